"""Line-first cleaning: judge every line, remove those that fail, then judge what is left."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm.common import WORD, made_once, unused_name

#: Phrases that mark a short line as page furniture, in lower case, and the characters of such a line.
SHORT = 120
BOILERPLATE = (
    "all rights reserved", "cookie policy", "privacy policy", "terms of service", "terms of use",
    "enable javascript", "javascript is disabled", "lorem ipsum", "sign up for our newsletter",
    "alle rechte vorbehalten", "tous droits réservés", "todos los derechos reservados",
)
#: A menu: three or more short labels between separators, and nothing else.  Nothing in it can match
#: in two ways, so a line takes time in proportion to its length.
MENU = r"^(?:[^|>»·•]{1,32}+[|>»·•]){2,}+[^|>»·•]{0,32}+$"
#: A label: at most three words and no punctuation mark.
LABEL = r"^\s*[^\s.!?:;,…。！？]+(?:\s+[^\s.!?:;,…。！？]+){0,2}\s*$"
#: Scripts that put no spaces between words: there a line is a label only up to this many characters.
UNSPACED, LONGEST_LABEL = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]", 6
#: A character that is neither letter, mark, digit nor white space.
SIGN = r"[^\p{L}\p{M}\p{N}\s]"

#: In packed numbers, the bits of a place in an array and the bits of the value found there.
_PLACE, _VALUE = (1 << 28) - 1, -(1 << 28)


def line_failure(line: Column) -> Column:
    """Why a line is not prose: ``boilerplate``, ``navigation``, ``punctuation`` or null.

    ``punctuation`` means a short label without any punctuation mark, or a line of which two
    fifths or more are signs.  A blank line never fails.
    """
    # The array gives the lower-case line a name, so that it is made once for all phrases.
    furniture = F.exists(F.array(F.lower(line)), lambda low: reduce(Column.__or__, (F.contains(low, F.lit(p)) for p in BOILERPLATE)))
    return (
        F.when(~line.rlike(WORD), F.lit(None).cast("string"))
        .when((F.length(line) <= SHORT) & furniture, "boilerplate")
        .when(line.rlike(MENU), "navigation")
        .when((line.rlike(LABEL) & ((F.length(line) <= LONGEST_LABEL) | ~line.rlike(UNSPACED))) | (F.regexp_count(line, F.lit(SIGN)) * 5 >= F.length(line) * 2), "punctuation")
    )


def _repeated_places(packed: Column) -> Column:
    """From sorted packed numbers, the places whose value occurs more than once."""

    def same(x: Column, at: Column) -> Column:
        return F.coalesce(x.bitwiseXOR(F.get(packed, at)).bitwiseAND(F.lit(_VALUE)) == 0, F.lit(False))

    twins = F.filter(packed, lambda x, i: same(x, i + 1) | same(x, i - 1))
    return F.transform(twins, lambda x: x.bitwiseAND(F.lit(_PLACE)))


def judge_documents(
    docs: DataFrame,
    text: str = "text",
    min_words: int = 50,
    max_repeated: float = 0.5,
    max_lost: float = 0.5,
) -> DataFrame:
    """``docs`` with a struct column ``quality``; no row is added or removed.

    Fields: ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words inside three-word windows that occur twice or more in the text),
    ``base_failed`` (fewer than ``min_words`` words, or a share of repeated words above
    ``max_repeated``), ``cleaned`` (the text without the lines that ``line_failure`` names),
    ``lost`` (the share of characters that those lines held) and ``kept`` (neither
    ``base_failed`` nor ``lost`` above ``max_lost``).

    A null or empty text has no words, so it fails; its ``cleaned`` text is null or empty.  Each row
    is judged by itself, so repeated rows get equal verdicts.  An existing column ``quality`` is
    replaced.  Everything is one projection: no shuffle, whatever the size of the table.
    """
    # Columns of their own, not fields of a struct: Spark computes a column once, but would work out
    # a field anew wherever it is used.
    names = ("words", "lines", "good", "grams", "high", "low", "places", "cleaned", "repeated")
    own = {name: unused_name(docs, f"own_{name}") for name in names}
    c = {name: F.col(column) for name, column in own.items()}
    whole = F.coalesce(F.col(text), F.lit(""))
    n = F.size(c["words"])

    step = docs.select(
        *(x for x in docs.columns if x.lower() != "quality"),
        F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)).alias(own["words"]), F.split(whole, "\n").alias(own["lines"]),
    )
    # A three-word window is known by one 64-bit hash.  Sorting its upper and its lower 36 bits,
    # each with the window's place, makes equal windows neighbours in both arrays.
    step = step.withColumns({
        own["good"]: F.filter(c["lines"], lambda x: line_failure(x).isNull()),
        own["grams"]: F.transform(
            F.slice(c["words"], F.lit(1), F.greatest(n - 2, F.lit(0))),
            lambda x, i: F.xxhash64(x, F.get(c["words"], i + 1), F.get(c["words"], i + 2)),
        ),
    })
    step = step.withColumns({
        own["high"]: F.sort_array(F.transform(c["grams"], lambda g, i: g.bitwiseAND(F.lit(_VALUE)).bitwiseOR(i.cast("long")))),
        own["low"]: F.sort_array(F.transform(c["grams"], lambda g, i: F.shiftleft(g, 28).bitwiseOR(i.cast("long")))),
        own["cleaned"]: F.when(F.col(text).isNotNull(), F.array_join(c["good"], "\n")),
    })
    step = step.withColumn(own["places"], F.sort_array(F.array_intersect(_repeated_places(c["high"]), _repeated_places(c["low"]))))
    covered = F.transform(c["places"], lambda p, i: F.least(F.lit(3), F.coalesce(F.get(c["places"], i + 1) - p, F.lit(3))))
    step = step.withColumn(own["repeated"], F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x))

    full = F.filter(c["lines"], lambda x: x.rlike(WORD))
    failed = (n < min_words) | (c["repeated"] > max_repeated * n)
    lost = F.when(F.length(whole) > 0, 1 - F.length(c["cleaned"]) / F.length(whole)).otherwise(0.0)
    return step.select(
        *(x for x in step.columns if x not in own.values()),
        made_once(F.struct(
            n.cast("long").alias("n_words"),
            F.length(F.array_join(c["words"], "")).cast("long").alias("word_chars"),
            F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (F.size(full) - F.size(F.array_distinct(full))).cast("long").alias("n_dup_lines"),
            c["repeated"].alias("n_repeat_words"),
            c["cleaned"].alias("cleaned"), failed.alias("base_failed"), lost.alias("lost"), (~failed & (lost <= max_lost)).alias("kept"),
        )).alias("quality"),
    )
