"""The corpus jobs as a whole: result columns over odd rows against brute force, and the pipeline over planted rows."""

import collections
import hashlib
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer
from vitrina.llm import queries
from vitrina.llm.secrets import SHAPES

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def odd(spark, data_root):
    """The folder with odd rows, and its texts by document."""
    folder = f"{data_root}/odd"
    return folder, {r.doc_id: r.text or "" for r in queries.table(spark, folder, "documents").select("doc_id", "text").collect()}


def test_secret_spans_are_listed_by_place_and_kind(spark, odd):
    folder, texts = odd
    rows = queries.secrets(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = [
            (m.start(), rank, m.end(), kind) for rank, (kind, (pattern, group, least)) in enumerate(SHAPES.items())
            for m in re.finditer(pattern, texts[r.doc_id]) if len(m[group]) >= least
        ]
        listed = [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)]
        assert r.base_sha256 == sha(",".join(listed)) and set(listed) <= set(r.spans.split(",")) | {""}
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s[3] == k for s in spans) for k in SHAPES]


def test_token_digests_equal_the_library(spark, odd):
    folder, texts = odd
    library = Tokenizer.from_str(queries.vocabulary("word_bpe_49k.json"))
    rows = queries.token_digests(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False)))


def test_packed_pieces_have_the_checksums_of_their_tokens(spark, odd):
    folder, texts = odd
    library = Tokenizer.from_str(queries.vocabulary("byte_bpe_50k.json"))
    pieces = collections.defaultdict(list)
    for r in queries.packed_documents(spark, folder).collect():
        pieces[r.doc_id].append(r)
    assert pieces.keys() == texts.keys()
    for i, text in texts.items():
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, queries.END_OF_DOCUMENT], "<u4")
        own = sorted(pieces[i], key=lambda p: p.start)
        assert [p.start for p in own] == [0, *np.cumsum([p.length for p in own])[:-1]] and sum(p.length for p in own) == len(ids)
        assert all(p.doc_tokens == len(ids) and p.ids_crc32 == zlib.crc32(ids[p.start:p.start + p.length].tobytes()) for p in own)


def planted(copies: int = 60) -> list[tuple]:
    """Made-up prose: originals, copies with a fiftieth of the words changed, one exact copy, one made-up credential."""
    rng = np.random.default_rng(3)
    letters = list("etaoinshrdlu")
    words = ["".join(rng.choice(letters, rng.integers(2, 9))) for _ in range(4000)]
    originals = [[rng.choice(words, 25).tolist() for _ in range(6)] for _ in range(copies)]
    changed = [[[w if rng.random() > 0.02 else str(rng.choice(words)) for w in line] for line in text] for text in originals]
    prose = ["\n".join(" ".join(line).capitalize() + "." for line in text) for text in originals + changed]
    prose[0] += "\nThe old note in the drawer of the clerk said that the password: hunter22hunter was never to be read aloud."
    return [(i, t, "en", "made up", len(t or "")) for i, t in enumerate([*prose, prose[1], None, "", "too short"])]
