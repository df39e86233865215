"""k-means whose assignments are pruned by zone maps over vectors in Hilbert order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.common import settle

#: Vectors in a block of the zone map.
BLOCK = 256
#: Bits of each component that the curve looks at.
CURVE_BITS = 4
#: Components beyond this could overflow the 64-bit squared distances of vectors with up to 1,024 of them.
LARGEST = 1 << 25
#: Up to this size, squared distances are exact in double precision, which computes them much faster.
EXACT = 1 << 20


def hilbert_ranks(points: np.ndarray, bits: int) -> np.ndarray:
    """For rows of whole numbers below ``2 ** bits``, their place on a Hilbert curve as big-endian bytes.

    Undoes, from the highest bit down, the turns and mirrorings that the curve makes in each of its
    cells; what is left is the place, one bit of every component after the other.
    """
    x = points.T.astype(np.int64, order="C")
    for level in reversed(range(1, bits)):
        below = (1 << level) - 1
        for row in x:
            mirrored = (row >> level & 1).astype(bool)
            swapped = np.where(mirrored, 0, (x[0] ^ row) & below)
            x[0] ^= np.where(mirrored, below, swapped)
            row ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turned = np.zeros_like(x[0])
    for level in range(1, bits):
        turned ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= turned
    planes = [x >> level & 1 for level in reversed(range(bits))]
    return np.packbits(np.concatenate(planes).astype(np.uint8).T, axis=1)


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be nearest to some point between ``low`` and ``high``.

    One whose least distance to the box exceeds the greatest distance of another cannot.
    """
    under, over = low - centroids, centroids - high
    nearest = (np.maximum(np.maximum(under, over), 0) ** 2).sum(1)
    farthest = (np.maximum(np.abs(under), np.abs(over)) ** 2).sum(1)
    return (nearest <= farthest.min()).nonzero()[0]


def nearest_centroids(points: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centroid, the first of equal ones, and the exact squared distance."""
    near = candidates(low, high, centroids)
    kind = np.float64 if max(np.abs(low).max(), np.abs(high).max(), np.abs(centroids).max()) <= EXACT else np.int64
    own, far = points.astype(kind), centroids[near].astype(kind)
    squares = (own ** 2).sum(1)[:, None] - 2 * own @ far.T + (far ** 2).sum(1)
    best = squares.argmin(1)
    return near[best], squares[np.arange(len(points)), best].astype(np.int64)


def zone_map(points: DataFrame, width: int) -> DataFrame:
    """``points (key, point)`` as rows of up to ``BLOCK`` neighbours on the curve, with the box around them."""
    ends = points.agg(F.min(F.array_min("point")).alias("low"), F.max(F.array_max("point")).alias("high")).first()
    low, span = ends["low"] or 0, max(1, (ends["high"] or 0) - (ends["low"] or 0) + 1)

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = ((batch["point"].flatten().to_numpy().reshape(-1, width) - low) << CURVE_BITS) // span
            places = pa.array([r.tobytes() for r in hilbert_ranks(cells, CURVE_BITS)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["key"], batch["point"], places], ["key", "point", "place"])

    def boxed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = batch["point"].flatten()
            flat = values.to_numpy().reshape(-1, width)
            starts = np.arange(0, len(flat), BLOCK)
            ends = np.append(starts, len(flat)).astype(np.int32)
            corners = np.arange(len(starts) + 1, dtype=np.int32) * width
            box = lambda f: pa.ListArray.from_arrays(corners, pa.array(f.reduceat(flat, starts).ravel()))
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(ends, batch["key"]), pa.ListArray.from_arrays(ends * width, values), box(np.minimum), box(np.maximum)],
                ["keys", "points", "low", "high"],
            )

    kind = points.schema["key"].dataType.simpleString()
    along = points.mapInArrow(ranked, f"key {kind}, point array<bigint>, place binary").repartitionByRange("place").sortWithinPartitions("place")
    return along.mapInArrow(boxed, f"keys array<{kind}>, points array<bigint>, low array<bigint>, high array<bigint>")


def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block in ``batch``: its keys, points, their centroids and squared distances."""
    for i in range(batch.num_rows):
        points, low, high = (batch[name][i].values.to_numpy() for name in ("points", "low", "high"))
        points = points.reshape(-1, centroids.shape[1])
        yield batch["keys"][i].values, points, *nearest_centroids(points, low, high, centroids)


def moved_centroids(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the rounded-down mean of the points nearest to it, or where it was if there are none.

    A task hands on one row of sums for each centroid, however many points it has read.
    """
    k, width = centroids.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, width), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            for _, points, own, _ in assigned(batch, centroids):
                order = own.argsort(kind="stable")
                found, starts = np.unique(own[order], return_index=True)
                sums[found] += np.add.reduceat(points[order], starts)
                counts += np.bincount(own, minlength=k)
        some = counts.nonzero()[0]
        corners = np.arange(len(some) + 1, dtype=np.int32) * width
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some]), pa.ListArray.from_arrays(corners, pa.array(sums[some].ravel()))], ["cluster", "n", "sums"])

    parts = blocks.mapInArrow(summed, "cluster bigint, n bigint, sums array<bigint>")
    total = F.array(*(F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(width)))
    new = centroids.copy()
    for row in parts.groupBy("cluster").agg(F.sum("n").alias("n"), total.alias("sums")).collect():  # one row for each centroid at most
        new[row["cluster"]] = [int(s) // row["n"] for s in row["sums"]]
    return new


def cluster_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", width: int = 64, k: int = 40, rounds: int = 5, seed: int = 2, scale: int = 256,
) -> DataFrame:
    """Clusters ``vectors`` around ``k`` centroids in exact whole numbers.

    Components become ``floor(scale * x)``.  The first centroids are the vectors whose keys, after
    ``seed`` and a colon, have the smallest SHA-256; ``rounds`` times every vector goes to the
    nearest centroid, of equally near ones the first, and every centroid to the mean of its vectors,
    rounded down.  A centroid without vectors stays where it is.

    Returns a row ``(key, cluster, distance, cluster_inertia, inertia, centroid)`` for each vector
    of ``width`` finite components; others (null, of another length, holding a null, or scaled beyond
    ``LARGEST``) are left out.  Repeated rows count as often as they occur; a null key hashes like an
    empty one.  With fewer than ``k`` vectors each starts a cluster; with none the result is empty.

    The vectors are read once a round, block by block; only sums for each centroid are shuffled.
    """
    scaled = F.transform(F.col(vector).cast("array<double>"), lambda x: x * scale)
    fits = (F.size("scaled") == width) & ~F.exists("scaled", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) >= LARGEST))
    kept = settle(
        vectors.select(F.col(key).alias("key"), scaled.alias("scaled")).where(F.coalesce(fits, F.lit(False)))
        .select("key", F.transform("scaled", lambda x: F.floor(x).cast("bigint")).alias("point"))
    )
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    first = kept.select("point", drawn.alias("drawn")).orderBy("drawn", "point").limit(k).collect()
    kind = kept.schema["key"].dataType.simpleString()
    if not first:
        return kept.select(F.col("key").alias(key), F.lit(0).alias("cluster"), *(F.lit(0).cast("bigint").alias(c) for c in ("distance", "cluster_inertia", "inertia")), F.col("point").alias("centroid"))
    blocks, centroids = settle(zone_map(kept, width)), np.array([row["point"] for row in first], np.int64)
    for _ in range(rounds):
        centroids = moved_centroids(blocks, centroids)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, _, own, squares in assigned(batch, centroids):
                yield pa.RecordBatch.from_arrays([keys, pa.array(own, pa.int32()), pa.array(squares)], ["key", "cluster", "distance"])

    out = settle(blocks.mapInArrow(placed, f"key {kind}, cluster int, distance bigint"))
    inertia = dict(out.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect())  # one row for each centroid at most
    whole = int(sum(inertia.values()))
    facts = out.sparkSession.createDataFrame(
        [(c, int(far), whole, centroids[c].tolist()) for c, far in inertia.items()], "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return out.join(F.broadcast(facts), "cluster").select(F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
