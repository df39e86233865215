"""Signatures of licences, from the most exact to the most general.

A line reads ``label | keyword | pattern``.  Patterns run on lower-case words with one space between
them, so "Apache-2.0" is ``apache 2 0``; they match whole words, at most ``LONGEST`` of them.  A rule
is tried only on texts that hold its keyword.  Of two places where one lies inside the other, the
rule further up wins.
"""

from __future__ import annotations

#: Words that a pattern can span, at most.
LONGEST = 24

#: Phrases that are reported wherever they stand, whatever else covers them.
PHRASES = """
cc-by | cc | cc by
gpl | public | general public license
reserved | reserved | all rights reserved
"""

SIGNATURES = """
agpl-3.0-only | agpl | spdx license identifier agpl 3 0(?: only)?
agpl-3.0-or-later | agpl | spdx license identifier agpl 3 0 or later
lgpl-2.1-only | lgpl | spdx license identifier lgpl 2 1(?: only)?
lgpl-2.1-or-later | lgpl | spdx license identifier lgpl 2 1 or later
lgpl-3.0-only | lgpl | spdx license identifier lgpl 3 0(?: only)?
lgpl-3.0-or-later | lgpl | spdx license identifier lgpl 3 0 or later
gpl-2.0-or-later | gpl | spdx license identifier gpl 2 0 or later
gpl-2.0-only | gpl | spdx license identifier gpl 2 0(?: only)?
gpl-3.0-or-later | gpl | spdx license identifier gpl 3 0 or later
gpl-3.0-only | gpl | spdx license identifier gpl 3 0(?: only)?
apache-2.0 | apache | spdx license identifier apache 2 0
apache-1.1 | apache | spdx license identifier apache 1 1
mit-0 | mit | spdx license identifier mit 0
mit | mit | spdx license identifier mit
bsd-2-clause | bsd | spdx license identifier bsd 2 clause
bsd-3-clause | bsd | spdx license identifier bsd 3 clause
0bsd | 0bsd | spdx license identifier 0bsd
isc | isc | spdx license identifier isc
mpl-2.0 | mpl | spdx license identifier mpl 2 0
epl-2.0 | epl | spdx license identifier epl 2 0
epl-1.0 | epl | spdx license identifier epl 1 0
cc0-1.0 | cc0 | spdx license identifier cc0 1 0
unlicense | unlicense | spdx license identifier unlicense
zlib | zlib | spdx license identifier zlib
bsl-1.0 | bsl | spdx license identifier bsl 1 0

agpl-3.0-or-later | affero | (?:gnu )?affero general public license (?:as published by the free software foundation )?(?:either )?version 3 (?:of the license )?or (?:at your option )?any later version
agpl-3.0 | affero | (?:gnu )?affero general public license (?:version |v )?3(?: 0)?
agpl-3.0 | agplv3 | (?:gnu )?agplv3
agpl-3.0 | agpl | (?:gnu )?agpl (?:version |v )?3(?: 0)?
agpl | affero | (?:gnu )?affero general public license
lgpl-2.1-or-later | lesser | (?:gnu )?lesser general public license (?:as published by the free software foundation )?(?:either )?version 2 1 (?:of the license )?or (?:at your option )?any later version
lgpl-3.0-or-later | lesser | (?:gnu )?lesser general public license (?:as published by the free software foundation )?(?:either )?version 3 (?:of the license )?or (?:at your option )?any later version
lgpl-2.1 | lesser | (?:gnu )?lesser general public license (?:version |v )?2 1
lgpl-3.0 | lesser | (?:gnu )?lesser general public license (?:version |v )?3(?: 0)?
lgpl-2.0 | library | (?:gnu )?library general public license (?:version |v )?2(?: 0)?
lgpl-2.1 | lgplv2 | (?:gnu )?lgplv2 1
lgpl-3.0 | lgplv3 | (?:gnu )?lgplv3
lgpl-2.1 | lgpl | (?:gnu )?lgpl (?:version |v )?2 1
lgpl-3.0 | lgpl | (?:gnu )?lgpl (?:version |v )?3(?: 0)?
lgpl | lesser | (?:gnu )?lesser general public license
lgpl | library | (?:gnu )?library general public license
gpl-2.0-or-later | gnu | gnu general public license as published by the free software foundation either version 2 (?:of the license )?or (?:at your option )?any later version
gpl-3.0-or-later | gnu | gnu general public license as published by the free software foundation either version 3 (?:of the license )?or (?:at your option )?any later version
gpl-2.0-or-later | public | general public license (?:version |v )2(?: 0)? or (?:at your option )?(?:any )?later
gpl-3.0-or-later | public | general public license (?:version |v )3(?: 0)? or (?:at your option )?(?:any )?later
gpl-1.0 | public | (?:gnu )?general public license (?:version |v )?1(?: 0)?
gpl-2.0 | public | (?:gnu )?general public license (?:version |v )?2(?: 0)?
gpl-3.0 | public | (?:gnu )?general public license (?:version |v )?3(?: 0)?
gpl-2.0 | gplv2 | (?:gnu )?gplv2
gpl-3.0 | gplv3 | (?:gnu )?gplv3
gpl-2.0 | gpl | (?:gnu )?gpl (?:version |v )?2(?: 0)?
gpl-3.0 | gpl | (?:gnu )?gpl (?:version |v )?3(?: 0)?
gfdl-1.3 | documentation | (?:gnu )?free documentation license (?:version |v )?1 3
gfdl-1.2 | documentation | (?:gnu )?free documentation license (?:version |v )?1 2
gfdl | documentation | gnu free documentation license
gfdl | gfdl | (?:gnu )?gfdl
gpl | gnu | gnu gpl
gpl | gpl | (?:licensed|released|distributed|available) under (?:the )?(?:terms of the )?gpl

apache-2.0 | apache | apache (?:software )?license (?:version |v )?2(?: 0)?
apache-1.1 | apache | apache (?:software )?license (?:version |v )?1 1
apache-1.0 | apache | apache (?:software )?license (?:version |v )?1 0
apache-2.0 | apache | (?:https?|www) (?:www )?apache org licenses license 2 0
apache-2.0 | apache | under (?:the )?apache (?:v )?2(?: 0)?
apache | apache | apache (?:software )?licen[sc]e

mit | permission | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit-0 | mit | mit no attribution(?: license)?
mit | mit | (?:the )?mit licen[sc]e
mit | mit | mit x11 licen[sc]e
mit | mit | (?:licensed|released|distributed|available) under (?:the )?(?:terms of the )?mit
mit | expat | (?:the )?expat licen[sc]e
mit | opensource | opensource org licenses mit
x11 | x11 | (?:the )?x11 licen[sc]e

bsd-4-clause | advertising | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
bsd-3-clause | endorse | may be used to endorse or promote products derived from this software without specific prior written permission
bsd-2-clause | redistribution | redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
0bsd | bsd | (?:zero clause|0 clause) bsd(?: licen[sc]e)?
bsd-2-clause | bsd | (?:simplified|freebsd|2 clause|two clause) bsd(?: licen[sc]e)?
bsd-3-clause | bsd | (?:new|revised|modified|3 clause|three clause) bsd(?: licen[sc]e)?
bsd-4-clause | bsd | (?:original|4 clause|four clause) bsd(?: licen[sc]e)?
bsd-2-clause | bsd | bsd (?:2|two) clause(?: licen[sc]e)?
bsd-3-clause | bsd | bsd (?:3|three) clause(?: licen[sc]e)?
bsd-4-clause | bsd | bsd (?:4|four) clause(?: licen[sc]e)?
bsd | bsd | bsd (?:style )?licen[sc]e
isc | isc | (?:the )?isc licen[sc]e
isc | permission | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted

mpl-2.0 | mozilla | (?:subject to the terms of the )?mozilla public licen[sc]e (?:version |v )?2(?: 0)?
mpl-1.1 | mozilla | (?:subject to the )?mozilla public licen[sc]e (?:version |v )?1 1
mpl-1.0 | mozilla | mozilla public licen[sc]e (?:version |v )?1 0
mpl-2.0 | mplv2 | mplv2(?: 0)?
mpl-2.0 | mpl | mpl (?:version |v )?2(?: 0)?
mpl-1.1 | mpl | mpl (?:version |v )?1 1
mpl | mozilla | mozilla public licen[sc]e
epl-2.0 | eclipse | eclipse public licen[sc]e (?:version |v )?2(?: 0)?
epl-1.0 | eclipse | eclipse public licen[sc]e (?:version |v )?1(?: 0)?
epl | eclipse | eclipse public licen[sc]e
edl-1.0 | eclipse | eclipse distribution licen[sc]e(?: (?:version |v )?1 0)?
eupl-1.2 | eupl | eupl (?:version |v )?1 2
eupl-1.1 | eupl | eupl (?:version |v )?1 1
eupl | european | european union public licen[sc]e
cddl-1.1 | cddl | cddl (?:version |v )?1 1
cddl-1.0 | cddl | cddl (?:version |v )?1 0
cddl | development | common development and distribution licen[sc]e
cpl-1.0 | common | common public licen[sc]e(?: (?:version |v )?1 0)?
cecill-2.1 | cecill | cecill (?:version |v )?2 1
cecill-b | cecill | cecill b(?: licen[sc]e)?
cecill-c | cecill | cecill c(?: licen[sc]e)?
cecill | cecill | cecill(?: free software licen[sc]e)?
osl-3.0 | open | open software licen[sc]e (?:version |v )?3 0
afl-3.0 | academic | academic free licen[sc]e (?:version |v )?3 0
afl | academic | academic free licen[sc]e
artistic-2.0 | artistic | artistic licen[sc]e (?:version |v )?2(?: 0)?
artistic-1.0 | artistic | artistic licen[sc]e (?:version |v )?1(?: 0)?
artistic | artistic | artistic licen[sc]e
bsl-1.0 | boost | boost software licen[sc]e(?: (?:version |v )?1 0)?
busl-1.1 | business | business source licen[sc]e(?: (?:version |v )?1 1)?
sspl-1.0 | side | server side public licen[sc]e(?: (?:version |v )?1)?
elastic-2.0 | elastic | elastic licen[sc]e (?:version |v )?2(?: 0)?
zlib | zlib | (?:the )?zlib(?: libpng)? licen[sc]e
zlib | misrepresented | the origin of this software must not be misrepresented you must not claim that you wrote the original software
libpng | libpng | (?:the )?libpng licen[sc]e
wtfpl | wtfpl | wtfpl
wtfpl | want | do what the fuck you want to public licen[sc]e
unlicense | unlicense | (?:the )?unlicense
unlicense | unencumbered | this is free and unencumbered software released into the public domain
ms-pl | microsoft | microsoft public licen[sc]e
ms-rl | microsoft | microsoft reciprocal licen[sc]e
python-2.0 | python | python software foundation licen[sc]e(?: (?:version |v )?2)?
postgresql | postgresql | postgresql licen[sc]e
php-3.01 | php | php licen[sc]e (?:version |v )?3 01
php | php | php licen[sc]e
ruby | ruby | ruby licen[sc]e
openssl | openssl | openssl licen[sc]e
curl | curl | curl licen[sc]e
ncsa | illinois | university of illinois ncsa open source licen[sc]e
upl-1.0 | universal | universal permissive licen[sc]e(?: (?:version |v )?1 0)?
vim | vim | vim licen[sc]e
w3c | w3c | w3c (?:software (?:notice and )?)?licen[sc]e
unicode | unicode | unicode (?:terms of use|licen[sc]e (?:agreement|v3))
ofl-1.1 | sil | sil open font licen[sc]e(?: (?:version |v )?1 1)?
ofl-1.1 | ofl | ofl (?:version |v )?1 1
ofl | font | open font licen[sc]e
json | evil | the software shall be used for good not evil
beerware | beer | if we meet some day and you think this stuff is worth it you can buy me a beer
beerware | beerware | beerware licen[sc]e
blueoak-1.0.0 | blue | blue oak model licen[sc]e(?: 1 0 0)?
mulan-psl-2.0 | mulan | mulan (?:permissive software licen[sc]e|psl) (?:version |v )?2

cc0-1.0 | cc0 | cc0(?: 1 0)?(?: universal)?
cc0-1.0 | zero | creative commons zero(?: (?:v )?1 0)?
cc0-1.0 | creativecommons | creativecommons org publicdomain zero 1 0
cc-by-nc-nd-4.0 | creativecommons | creativecommons org licenses by nc nd 4 0
cc-by-nc-sa-4.0 | creativecommons | creativecommons org licenses by nc sa 4 0
cc-by-nc-4.0 | creativecommons | creativecommons org licenses by nc 4 0
cc-by-nd-4.0 | creativecommons | creativecommons org licenses by nd 4 0
cc-by-sa-4.0 | creativecommons | creativecommons org licenses by sa 4 0
cc-by-sa-3.0 | creativecommons | creativecommons org licenses by sa 3 0
cc-by-4.0 | creativecommons | creativecommons org licenses by 4 0
cc-by-3.0 | creativecommons | creativecommons org licenses by 3 0
cc-by-nc-nd-4.0 | cc | cc by nc nd 4 0
cc-by-nc-nd-3.0 | cc | cc by nc nd 3 0
cc-by-nc-nd | cc | cc by nc nd
cc-by-nc-sa-4.0 | cc | cc by nc sa 4 0
cc-by-nc-sa-3.0 | cc | cc by nc sa 3 0
cc-by-nc-sa | cc | cc by nc sa
cc-by-nc-4.0 | cc | cc by nc 4 0
cc-by-nc-3.0 | cc | cc by nc 3 0
cc-by-nc | cc | cc by nc
cc-by-nd-4.0 | cc | cc by nd 4 0
cc-by-nd-3.0 | cc | cc by nd 3 0
cc-by-nd | cc | cc by nd
cc-by-sa-4.0 | cc | cc by sa 4 0
cc-by-sa-3.0 | cc | cc by sa 3 0
cc-by-sa | cc | cc by sa
cc-by-4.0 | cc | cc by 4 0
cc-by-3.0 | cc | cc by 3 0
cc-by-nc-nd-4.0 | commons | creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: works)? 4 0
cc-by-nc-nd | commons | creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: works)?
cc-by-nc-sa-4.0 | commons | creative commons attribution non ?commercial share ?alike 4 0
cc-by-nc-sa | commons | creative commons attribution non ?commercial share ?alike
cc-by-nc-4.0 | commons | creative commons attribution non ?commercial 4 0
cc-by-nc | commons | creative commons attribution non ?commercial
cc-by-nd-4.0 | commons | creative commons attribution no ?deriv(?:ative)?s(?: works)? 4 0
cc-by-nd | commons | creative commons attribution no ?deriv(?:ative)?s(?: works)?
cc-by-sa-4.0 | commons | creative commons attribution share ?alike 4 0
cc-by-sa-3.0 | commons | creative commons attribution share ?alike 3 0
cc-by-sa | commons | creative commons attribution share ?alike
cc-by-4.0 | commons | creative commons attribution 4 0
cc-by-3.0 | commons | creative commons attribution 3 0
cc-by | commons | creative commons attribution
cc | commons | (?:under (?:a |the )?)?creative commons(?: public)? licen[sc]e
odbl-1.0 | database | open (?:data commons open )?database licen[sc]e(?: (?:version |v )?1 0)?
odbl-1.0 | odbl | odbl(?: (?:version |v )?1 0)?
pddl-1.0 | pddl | pddl(?: (?:version |v )?1 0)?
odc-by-1.0 | odc | odc by(?: (?:version |v )?1 0)?
ogl-uk-3.0 | government | open government licen[sc]e (?:version |v )?3 0
ogl | government | open government licen[sc]e
etalab-2.0 | etalab | (?:licence ouverte|open licence) etalab(?: (?:version |v )?2 0)?

public-domain | domain | (?:released |placed |dedicated )?(?:in|into|to) the public domain
public-domain | domain | (?:is|are) (?:in )?public domain
no-commercial-use | commercial | (?:for|not for|no) (?:non )?commercial use(?: only)?
proprietary | proprietary | proprietary and confidential
proprietary | prohibited | unauthori[sz]ed (?:copying|reproduction|distribution|use) (?:of this (?:file|work|software|document) )?(?:via any medium )?is strictly prohibited
proprietary | reproduced | may not be (?:copied|reproduced|distributed|reproduced or distributed) without (?:the )?(?:prior )?(?:express )?(?:written )?permission
reserved | reservados | todos los derechos reservados
reserved | rechte | alle rechte vorbehalten
reserved | droits | tous droits réservés
copyright | copyright | copyright(?: c)? (?:19|20)[0-9]{2}(?: (?:19|20)[0-9]{2})?
"""


def parse_rules(lines: str) -> list[tuple[str, str, str]]:
    """``(label, keyword, pattern)`` of each line that is not blank."""
    return [tuple(part.strip() for part in line.split("|", 2)) for line in lines.splitlines() if line.strip()]
