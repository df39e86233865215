"""Language identification by compression: a text is in the language whose dictionary shrinks it most."""

from __future__ import annotations

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Excerpts that make a language's dictionary, and the characters in each.
EXCERPTS, EXCERPT_CHARS = 128, 800
#: Texts are compressed in blocks of this many bytes: within a block the dictionary matters more
#: than what the text itself has said before.
BLOCK = 4096
#: Thorough search in tables small enough that setting them up costs little for a short text.
PARAMETERS = {"window_log": 18, "hash_log": 15, "chain_log": 16, "search_log": 4, "min_match": 3, "target_length": 16, "strategy": zstandard.STRATEGY_LAZY2}
UNKNOWN = "und"


def learn_dictionaries(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, bytes]:
    """For each language of ``labelled``, excerpts that zstandard can use as a raw dictionary.

    Every labelled text takes part: it falls into one of ``EXCERPTS`` slots by its hash, and each
    slot keeps the middle of the text with the smallest second hash.  So copies count once, and
    the driver gets at most ``EXCERPTS`` times ``EXCERPT_CHARS`` characters for each language.
    Rows without text or language are left out.
    """
    middle = F.substring(F.lower(F.col(text)), F.greatest(F.lit(1), (F.length(text) / 2).cast("int") - EXCERPT_CHARS // 2), F.lit(EXCERPT_CHARS))
    kept = (
        labelled.where(F.col(text).rlike(r"\p{L}") & F.col(lang).isNotNull())
        .select(F.col(lang).alias("lang"), F.pmod(F.xxhash64(text), F.lit(EXCERPTS)).alias("slot"), F.xxhash64(F.lit("order"), text).alias("order"), middle.alias("excerpt"))
        .groupBy("lang", "slot").agg(F.min_by("excerpt", "order").alias("excerpt"))
    )
    parts: dict[str, list[bytes]] = {}
    for row in sorted(kept.collect(), key=lambda r: (r["lang"], r["slot"])):
        parts.setdefault(row["lang"], []).append(row["excerpt"].encode())
    return {name: b"\n".join(found) for name, found in parts.items()}


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text", margin: float = 0.01) -> DataFrame:
    """``docs`` with a struct column ``language``: ``lang``, ``score`` and ``sure``.

    The whole text, in lower case, is compressed once with each dictionary.  ``lang`` is the language with the
    smallest result (of equal ones, the first by name), ``score`` how much smaller it is than the
    runner-up, from 0 to 1, and ``sure`` whether that is at least ``margin``.  A text that is null
    or has no letter, and any text if there is no dictionary, gives ``und`` with score 0.  With a
    single dictionary the score is 0 as well.  An existing column ``language`` is replaced.
    """
    names = sorted(dictionaries)

    @F.pandas_udf("struct<lang:string,score:double>")
    def smallest(texts: pd.Series) -> pd.DataFrame:
        settings = zstandard.ZstdCompressionParameters(**PARAMETERS, write_content_size=False, write_dict_id=False)
        coders = []
        for name in names:
            words = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(compression_params=settings)
            coders.append(zstandard.ZstdCompressor(dict_data=words, compression_params=settings))

        def best(raw: bytes | None) -> tuple[str, float]:
            if raw is None or not coders:
                return UNKNOWN, 0.0
            blocks = [raw[i:i + BLOCK] for i in range(0, len(raw), BLOCK)]
            sizes = [sum(len(c.compress(b)) for b in blocks) for c in coders]
            first, second = sorted(sizes)[:2] if len(sizes) > 1 else sizes * 2
            return names[sizes.index(first)], 1 - first / second

        return pd.DataFrame([best(t) for t in texts], columns=["lang", "score"])

    spoken = F.when(F.col(text).rlike(r"\p{L}"), F.lower(F.col(text)).cast("binary"))
    found = docs.select(*(c for c in docs.columns if c.lower() != "language"), smallest(spoken).alias("language"))
    return found.withColumn("language", F.col("language").withField("sure", (F.col("language.score") >= margin) & (F.col("language.lang") != UNKNOWN)))
