"""SimHash near-duplicates, linked through a hierarchical index in Gray order."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.common import components, local_roots, settle

#: Most fingerprints that one task compares at once; larger groups are split by further bits.
GROUP = 1024
#: Children of a node of the index.
FAN_OUT = 8
#: Shingles hashed at once, so that a very long text needs no more memory than this many.
SLICE = 1 << 16


def fingerprint(text: bytes | None, words: int) -> int:
    """The 64-bit SimHash of a UTF-8 text as a signed number.

    A-Z count as a-z.  A bit is set if it is set in more than half of the hashes of all runs of
    ``words`` words; a text with fewer words is one run, one without words gives zero.
    """
    parts = (text or b"").lower().split()
    if not parts:
        return 0
    width = min(words, len(parts))
    total, ones = len(parts) - width + 1, np.zeros(64, np.int64)
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*(islice(parts, i, None) for i in range(width)))), repeat(42))
    while (part := np.fromiter(islice(hashes, SLICE), np.uint64)).size:
        ones += np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Where each code stands in the order in which neighbours differ by one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def close_pairs(codes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of ``codes``, sorted by Gray rank, that differ in ``bits`` bits or fewer.

    Neighbours in Gray order share most bits.  A node of the index holds the bits that all codes
    below it share.  Two nodes are compared on bits that both have fixed; descending adds only the
    differences in newly fixed bits, and a pair of nodes beyond ``bits`` is dropped with all below.
    """
    levels = [(codes, np.full(len(codes), ~np.uint64(0)))]
    while len(levels[-1][0]) > 1:
        value, fixed = levels[-1]
        starts = np.arange(0, len(value), FAN_OUT)
        same = np.bitwise_and.reduceat(value, starts) | np.bitwise_and.reduceat(~value, starts)
        levels.append((value[starts], same & np.bitwise_and.reduceat(fixed, starts)))
    a = b = np.zeros(1, np.int64)
    apart, seen = np.zeros(1, np.int64), np.zeros(1, np.uint64)
    for value, fixed in reversed(levels):
        if len(value) > 1:
            step = np.arange(FAN_OUT)
            shape = (len(a), FAN_OUT, FAN_OUT)
            left = np.broadcast_to((a[:, None] * FAN_OUT + step)[:, :, None], shape).ravel()
            right = np.broadcast_to((b[:, None] * FAN_OUT + step)[:, None, :], shape).ravel()
            real = (left <= right) & (right < len(value))
            parent = np.repeat(np.arange(len(a)), FAN_OUT * FAN_OUT)[real]
            a, b, apart, seen = left[real], right[real], apart[parent], seen[parent]
        known = fixed[a] & fixed[b]
        apart = apart + np.bitwise_count((value[a] ^ value[b]) & known & ~seen)
        near = apart <= bits
        a, b, apart, seen = a[near], b[near], apart[near], known[near]
    return a[a < b], b[a < b]


def _split(mask: int, parts: int) -> list[int]:
    """``mask`` with one of ``parts`` equal shares of its free bits added, for each share."""
    free = [i for i in range(64) if not mask >> i & 1]
    return [mask | sum(1 << i for i in share) for share in (free[len(free) * p // parts:len(free) * (p + 1) // parts] for p in range(parts))]


def link_fingerprints(codes: DataFrame, bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct 64-bit numbers ``code`` as all close pairs would.

    Two codes that differ in at most ``bits`` bits agree on one of ``bits + 1`` shares of them, so
    codes are grouped by each share.  A group of more than ``GROUP`` codes is split again by shares
    of the bits still free.  As the codes are distinct and their free bits dwindle, every group
    ends small: none is cut short and no pair is missed.
    """
    signed = lambda m: m - (1 << 64) if m >> 63 else m

    @F.pandas_udf("array<struct<a:bigint,b:bigint>>")
    def joined(groups: pd.Series) -> pd.Series:
        def links(group: np.ndarray) -> list[dict[str, int]]:
            own = np.asarray(group, np.int64).view(np.uint64)
            own = own[np.argsort(gray_rank(own))]
            a, b = close_pairs(own, bits)
            root = local_roots(len(own), a, b)
            own = own.view(np.int64)
            return [{"a": int(own[i]), "b": int(own[r])} for i, r in enumerate(root) if i != r]

        return groups.map(links)

    masks, found = _split(0, bits + 1), None
    rows = codes.select("code", F.explode(F.array(*(F.lit(signed(m)) for m in masks))).alias("mask"))
    while True:
        rows = rows.withColumn("share", F.col("code").bitwiseAND(F.col("mask")))
        crowded = settle(rows.groupBy("mask", "share").count().where(F.col("count") > GROUP).drop("count"))
        last = crowded.isEmpty()
        fit = rows if last else rows.join(crowded, ["mask", "share"], "left_anti")
        groups = fit.groupBy("mask", "share").agg(F.collect_list("code").alias("codes")).where(F.size("codes") > 1)
        links = groups.select(F.explode(joined("codes")).alias("link")).select("link.a", "link.b")
        found = links if found is None else found.unionByName(links)
        if last:
            return found
        finer = {m: _split(m, bits + 1) for m in masks}
        masks = sorted({x for f in finer.values() for x in f})
        next_masks = F.create_map(*(x for m, f in finer.items() for x in (F.lit(signed(m)), F.array(*(F.lit(signed(i)) for i in f)))))
        rows = settle(rows.join(crowded, ["mask", "share"], "left_semi").select("code", F.explode(next_masks[F.col("mask")]).alias("mask")))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, bits: int = 2) -> DataFrame:
    """One row ``(key, fingerprint, component, text_hash)`` for every row of ``docs``.

    ``component`` is the smallest key among all documents that can be reached over links, where
    fingerprints link if they differ in ``bits`` bits or fewer.  Null, empty and blank texts have
    fingerprint zero and link like any other.  A null key never is the smallest, unless a
    component has no other.  ``text_hash`` tells rows with one key apart.  Copies are reduced to one fingerprint before anything is compared.
    """
    @F.pandas_udf("bigint")
    def hashed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: fingerprint(t, words)).astype("int64")

    # An empty text hashes like a null one, and Arrow hands missing bytes on as None.
    own = settle(docs.select(F.col(key), F.xxhash64(text).alias("text_hash"), hashed(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("fingerprint")))
    codes = settle(own.groupBy(F.col("fingerprint").alias("code")).agg(F.min(key).alias("least")))
    joined = components(link_fingerprints(codes.select("code"), bits))
    classes = codes.join(joined, codes["code"] == joined["node"], "left").select("code", "least", F.coalesce("component", "code").alias("root"))
    smallest = classes.groupBy("root").agg(F.min("least").alias("component"))
    named = classes.join(smallest, "root").select(F.col("code").alias("fingerprint"), "component")
    return own.join(named, "fingerprint").select(key, "fingerprint", "component", "text_hash")


def keep_first_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, bits: int = 2) -> DataFrame:
    """``docs`` without the near-duplicates of a document with a smaller key.

    Documents without a key stay.  Rows that repeat key and text are one document: they stay alike.
    """
    found = near_duplicates(docs, key, text, words, bits).where(F.col(key) != F.col("component"))
    gone = found.select(F.xxhash64(key, "text_hash").alias("gone")).distinct()
    return docs.join(gone, F.xxhash64(docs[key], F.xxhash64(docs[text])) == gone["gone"], "left_anti")
