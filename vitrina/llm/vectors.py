"""Near-duplicate vectors by an inverted multi-index over two independent codebooks."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.common import components, local_roots, settle

#: Vectors that fit the codebooks and the reach of a search, at most.
SAMPLE = 20_000
#: Vectors that a cell holds on average.
CELL = 200
#: Codewords of a codebook at most: the grid has the square of that many cells.
CODEWORDS = 1024
#: Vectors compared at once; a crowded cell is many such blocks.
BLOCK = 512


def codebook(points: np.ndarray, size: int, seed: int) -> np.ndarray:
    """``size`` codewords for ``points`` by k-means, from randomly picked points."""
    rng = np.random.default_rng(seed)
    words = points[rng.choice(len(points), min(size, len(points)), replace=False)]
    for _ in range(10):
        own = distances(points, words).argmin(axis=1)
        sums = np.zeros_like(words)
        np.add.at(sums, own, points)
        counts = np.bincount(own, minlength=len(words))[:, None]
        words = np.where(counts > 0, sums / np.maximum(counts, 1), words)
    return words


def distances(points: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Squared distances of points to codewords."""
    return (points ** 2).sum(1)[:, None] - 2 * points @ words.T + (words ** 2).sum(1)


def nearest_cells(first: np.ndarray, second: np.ndarray, reach: float) -> Iterator[tuple[int, int]]:
    """Cells of the grid from the nearest on, until they are ``reach`` farther than the nearest.

    A multi-sequence traversal: ``first`` and ``second`` are a vector's distances to the codewords
    of either half.  Both are walked in rising order, and a heap holds the next cell of each row.
    """
    one, two = first.argsort(), second.argsort()
    start = first[one[0]] + second[two[0]]
    heap = [(start, 0, 0)]
    while heap:
        far, i, j = heappop(heap)
        if far > start + reach:
            return
        yield int(one[i]), int(two[j])
        if j == 0 and i + 1 < len(one):
            heappush(heap, (first[one[i + 1]] + second[two[0]], i + 1, 0))
        if j + 1 < len(two):
            heappush(heap, (first[one[i]] + second[two[j + 1]], i, j + 1))


def fit_index(sample: np.ndarray, total: int, cosine: float, recall: float) -> tuple[np.ndarray, np.ndarray, float]:
    """Codebooks for both halves of unit vectors, and how far a search has to reach.

    The grid grows with ``total``, so that cells do not.  Each sampled vector gets an invented
    partner at exactly ``cosine`` in a random direction, the hardest one to find; the reach is what
    leads a share ``recall`` of them to their partner's cell.
    """
    half = sample.shape[1] // 2
    size = int(min(CODEWORDS, max(1, np.ceil(np.sqrt(total / CELL)))))
    one, two = codebook(sample[:, :half], size, 1), codebook(sample[:, half:], size, 2)
    aside = np.random.default_rng(3).normal(size=sample.shape)
    aside -= (aside * sample).sum(1, keepdims=True) * sample
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    partner = cosine * sample + np.sqrt(1 - cosine**2) * aside
    excess = np.zeros(len(sample))
    for words, part in ((one, slice(None, half)), (two, slice(half, None))):
        far = distances(sample[:, part], words)
        excess += far[np.arange(len(far)), distances(partner[:, part], words).argmin(1)] - far.min(1)
    return one, two, float(np.quantile(excess, recall))


def link_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = 0.9, recall: float = 0.99) -> DataFrame:
    """One row ``(key, n_links, component, kept)`` for every row of ``vectors``.

    ``n_links`` counts the other rows at ``cosine`` or more, ``component`` is the smallest key that
    links lead to, and ``kept`` says whether that is the row's own.  All links found are exact;
    about ``recall`` of those right at the threshold are found, and more of the closer ones.
    Vectors that are null, zero or hold a null or non-finite number link with nothing; others link
    with those of their own length, each length having an index of its own.  Copies are compared as one.  Every vector is indexed in the cell of its nearest
    codewords; of two vectors, the one in the lower cell looks for the other.  Crowded cells are
    compared block by block, so no task holds more than two blocks.
    """
    number = F.col("vector")
    length = F.aggregate(number, F.lit(0.0), lambda a, x: a + x * x)
    usable = ~F.exists(number, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & (length > 0) & (length < float("inf"))
    rows = settle(
        vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
        .withColumn("code", F.when(usable, F.xxhash64("vector")))
    )
    widths = [r["width"] for r in rows.where("code is not null").select(F.size("vector").alias("width")).distinct().collect()]
    named = rows.select("code", F.lit(0).cast("bigint").alias("n_links"), F.col("key").alias("component")).limit(0)
    for width in widths:
        named = named.unionByName(_linked(rows.where((F.size("vector") == width) & F.col("code").isNotNull()), cosine, recall))
    out = rows.join(named, "code", "left").select("key", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "key").alias("component"))
    return out.withColumn("kept", F.col("key").eqNullSafe(F.col("component"))).withColumnRenamed("key", key)


def _linked(rows: DataFrame, cosine: float, recall: float) -> DataFrame:
    """``(code, n_links, component)`` for each different vector of ``rows (key, vector, code)``, which have one length."""
    length = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    scaled = F.transform("vector", lambda x: x / F.sqrt(length))
    classes = settle(rows.groupBy("code", "vector").agg(F.count("*").alias("copies"), F.min("key").alias("least")).withColumn("vector", scaled))
    sample = np.array([r["vector"] for r in classes.select("vector", F.xxhash64("code").alias("order")).orderBy("order").limit(SAMPLE).collect()])
    one, two, reach = fit_index(sample, classes.count(), cosine, recall)

    @F.pandas_udf("array<int>")
    def cells(unit: pd.Series) -> pd.Series:
        points = np.stack(unit.to_numpy())
        half = one.shape[1]
        found = []
        for first, second in zip(distances(points[:, :half], one), distances(points[:, half:], two)):
            near = [i * len(two) + j for i, j in nearest_cells(first, second, reach)]
            found.append([near[0], *(c for c in near[1:] if c > near[0])])
        return pd.Series(found)

    placed = settle(classes.select("code", "copies", "vector", F.posexplode(cells("vector")).alias("turn", "cell")).withColumn("home", F.col("turn") == 0).drop("turn"))
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    crowd = placed.groupBy("cell").agg(blocks(F.count("*")).alias("askers"), blocks(F.count_if("home")).alias("holders")).where("holders > 0")
    placed = placed.join(crowd, "cell")
    spread = lambda n: F.pmod(F.xxhash64("code"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    body = ["cell", "code", "copies", "vector", "home"]
    asking = placed.select(*body, F.lit(True).alias("asks"), spread("askers").alias("i"), every("holders").alias("j"))
    holding = placed.where("home").select(*body, F.lit(False).alias("asks"), every("askers").alias("i"), spread("holders").alias("j"))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        a, b = block[block["asks"]], block[~block["asks"]]
        if a.empty or b.empty:
            return pd.DataFrame({"code": [], "links": [], "root": []}).astype("int64")
        near = np.stack(a["vector"].to_numpy()) @ np.stack(b["vector"].to_numpy()).T >= cosine
        left, right = a["code"].to_numpy(), b["code"].to_numpy()
        near &= ~a["home"].to_numpy()[:, None] | (left[:, None] < right)  # two that live here meet twice
        i, j = near.nonzero()
        codes = np.concatenate([left, right])
        links = np.concatenate([near @ b["copies"].to_numpy(), a["copies"].to_numpy() @ near])
        root = codes[local_roots(len(codes), i, j + len(left))]
        return pd.DataFrame({"code": codes, "links": links, "root": root})[links > 0]

    found = settle(asking.unionByName(holding).groupBy("cell", "i", "j").applyInPandas(compare, "code bigint, links bigint, root bigint"))
    joined = components(found.select(F.col("code").alias("a"), F.col("root").alias("b")))
    linked = (
        classes.select("code", "copies", "least")
        .join(found.groupBy("code").agg(F.sum("links").alias("links")), "code", "left")
        .join(joined.withColumnRenamed("node", "code"), "code", "left")
        .select("code", "least", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "code").alias("root"))
    )
    smallest = linked.groupBy("root").agg(F.min("least").alias("component"))
    return linked.join(smallest, "root").select("code", "n_links", "component")
