"""Packing of documents into training sequences: first-fit decreasing with a tournament tree."""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitrina.llm.bpe import byte_letters

#: Pieces that are packed together, on average.
GROUP = 4096
#: Documents whose pieces are handed on together, so that a task holds the tokens of few.
HANDED = 200
#: The split pattern of byte-level vocabularies.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(maxsize=2)
def byte_encoding(config: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of a tokenizer file's JSON text.  Its merges rank by id."""
    known, byte = json.loads(config), {c: b for b, c in enumerate(byte_letters())}
    special = {t["content"]: t["id"] for t in known["added_tokens"]}
    ranks = {bytes(map(byte.__getitem__, t)): i for t, i in known["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


#: White space so long that the fast encoder's pattern gives up on it.
LONG_GAP = re.compile(r"\s{10000}")


@lru_cache(maxsize=2)
def patient_encoding(config: str) -> Tokenizer:
    """The same vocabulary in a slower encoder that takes any text."""
    return Tokenizer.from_str(config)


def token_ids(text: str, config: str) -> list[int]:
    if LONG_GAP.search(text):
        return patient_encoding(config).encode(text, add_special_tokens=False).ids
    return byte_encoding(config).encode(text, allowed_special="all")


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each size and its offset there; bins hold ``capacity``.

    The largest sizes come first, each into the first bin with room.  The leaves of the tournament
    tree are the bins' free capacities and each node is the larger of its two, so that bin is found
    by one walk from the root.
    """
    leaves = 1 << max(0, int(len(sizes) - 1).bit_length())
    free = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for i in np.argsort(-sizes, kind="stable"):
        size, node = int(sizes[i]), 1
        while node < leaves:
            node *= 2
            node += free[node] < size
        bins[i], offsets[i] = node - leaves, capacity - free[node]
        free[node] -= size
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins, offsets


def pack_documents(
    docs: DataFrame, config: str, end: int, key: str = "doc_id", text: str = "text", capacity: int = 2048, with_ids: bool = True,
) -> DataFrame:
    """Cuts the tokens of ``docs`` into pieces and gives each a place in a sequence.

    A document's tokens are those of its whole text, then ``end``; a null text counts as empty.
    Documents longer than ``capacity`` are cut into full pieces and a rest.  Returns one row per
    piece: ``key``, ``start`` (the document's tokens before it), ``length``, ``ids_crc32`` (of the
    ids as little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id``, ``offset`` and, if
    ``with_ids``, ``ids``.  Pieces are dealt at random into groups of about ``GROUP``, each packed
    by itself, so a sequence never spans groups.  Repeated rows are packed as often as they occur.
    """
    fields = "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint" + (", ids array<int>" if with_ids else "")
    kind = docs.schema[key].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["key", "place", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * with_ids]
        for part in (batch.iloc[i:i + HANDED] for batch in batches for i in range(0, len(batch), HANDED)):
            rows = []
            for name, place, whole in part.itertuples(index=False):
                ids = np.array([*token_ids(whole, config), end], "<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start:start + capacity]
                    row = name, place, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)
                    rows.append((*row, piece.astype(np.int32)) if with_ids else row)
            yield pd.DataFrame(rows, columns=columns)

    def pack(group: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["place", "start"])
        bins, offsets = first_fit_decreasing(pieces["length"].to_numpy(), capacity)
        return pieces.drop(columns=["place", "dealt"]).assign(sequence_id=(int(group[0]) << 32) + bins, offset=offsets)

    groups = docs.count() // GROUP + 1
    # Keys travel as text, since pandas would round large numbers beside a null one.
    # A row's place in the table spreads repeated rows and keys over the groups.
    rows = docs.select(F.col(key).cast("string").alias("key"), F.monotonically_increasing_id().alias("place"), F.coalesce(text, F.lit("")).alias("text"))
    pieces = rows.mapInPandas(cut, f"key string, place bigint, {fields}").withColumn("dealt", F.pmod(F.xxhash64("place", "start"), F.lit(groups)))
    packed = pieces.groupBy("dealt").applyInPandas(pack, f"key string, {fields}, sequence_id bigint, offset bigint")
    return packed.withColumn("key", F.col("key").cast(kind)).withColumnRenamed("key", key)
