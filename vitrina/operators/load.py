"""Loading judged documents into collections.

Unordered loads accept every valid document whose unique key is free, in (lote, seq) order:
that is exactly ``vitrina.plans.validation.apply_unique``.

Ordered loads stop each batch at its first failure.  A document fails when a contract rule
rejects it, when its key repeats an earlier document of the same batch, or when its key is held
by a document accepted in an earlier batch (or already stored).  The last condition makes a
batch's cut-off depend on the cut-offs of earlier batches.  The dependency is causal (a batch
depends only on batches loaded before it), so it has exactly one solution, which we reach by
fixed-point iteration:

1. Everything that does not depend on other batches is computed once, in bulk: rule verdicts,
   in-batch repeats and each batch's *static* cut-off (its first invalid or repeating document).
2. Only documents before their batch's static cut-off whose key also occurs in another batch, or
   is already stored, can be affected by other batches.  This *contested* set is usually tiny.
3. Starting from the static cut-offs, each round recomputes every batch's cut-off from the
   previous round's accepted contested documents.  After round r the first r batches in load
   order are final, and a round that changes nothing is the solution.

Each round's cut-offs are written as a small table under the state folder, which cuts the
lineage of the loop.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.operators.unique import first_per_key
from vitrina.operators.validate import REASONS_TYPE, reason

ACCEPTED, REJECTED, NOT_ATTEMPTED = "accepted", "rejected", "not_attempted"
COLLECTION = ["etapa", "coleccion"]
DOC = ["lote", "seq"]


def _null_safe_key_join(left: DataFrame, right: DataFrame) -> Column:
    return (
        (left["etapa"] == right["etapa"])
        & (left["coleccion"] == right["coleccion"])
        & left["key"].eqNullSafe(right["key"])
    )


def ordered_load(
    judged: DataFrame,
    order: Column,
    state_dir: str,
    held_keys: DataFrame | None = None,
) -> DataFrame:
    """Statuses of an ordered load.

    ``judged`` holds distinct documents with ``lote, seq, etapa, coleccion, reasons`` (rule
    violations, uniqueness aside), ``key`` and ``unique_path`` (NULL when the collection has no
    unique key).  ``order`` is a per-batch sort key (for example ``struct(first arrival, lote)``)
    computed from the batch's rows.  ``held_keys`` holds ``etapa, coleccion, key`` already stored.
    Returns ``judged`` with ``status`` and final ``reasons``.
    """
    spark = judged.sparkSession
    run_dir = os.path.join(state_dir, f"ordered-{uuid.uuid4().hex}")
    base = judged.withColumn("_valid", F.size("reasons") == 0).withColumn(
        "_keyed", F.col("unique_path").isNotNull()
    )
    batch_order = base.groupBy("lote").agg(order.alias("_order"))

    keyed = base.where("_valid AND _keyed").select(*COLLECTION, "key", *DOC)
    firsts = first_per_key(keyed, [*COLLECTION, "lote", "key"], ["seq"], DOC, "_first_in_batch")
    repeats = firsts.where(~F.col("_first_in_batch")).select(*DOC).withColumn("_repeat", F.lit(True))
    docs = base.join(repeats, DOC, "left").withColumn("_repeat", F.coalesce("_repeat", F.lit(False)))
    docs = docs.withColumn("_static_fail", ~F.col("_valid") | F.col("_repeat"))

    static_cut = docs.groupBy("lote").agg(F.min(F.when(F.col("_static_fail"), F.col("seq"))).alias("_static_cut"))
    docs = docs.join(static_cut, "lote").join(batch_order, "lote")

    candidates = docs.where(
        F.col("_valid")
        & F.col("_keyed")
        & ~F.col("_repeat")
        & (F.col("_static_cut").isNull() | (F.col("seq") < F.col("_static_cut")))
    ).select(*COLLECTION, "key", *DOC, "_order", "_static_cut")

    spread = candidates.groupBy(*COLLECTION, "key").agg(F.countDistinct("lote").alias("_batches"))
    if held_keys is not None:
        held = held_keys.select(*COLLECTION, "key").distinct().withColumn("_held", F.lit(True))
    else:
        held = spark.createDataFrame([], "etapa int, coleccion string, key string, _held boolean")
    spread = spread.join(held, _null_safe_key_join(spread, held), "left").select(
        spread["etapa"], spread["coleccion"], spread["key"], "_batches", F.coalesce(held["_held"], F.lit(False)).alias("_held")
    )
    live_keys = spread.where((F.col("_batches") > 1) | F.col("_held"))
    contested = candidates.join(live_keys, _null_safe_key_join(candidates, live_keys), "left_semi")
    contested = contested.join(
        live_keys.select(
            F.col("etapa").alias("_e"), F.col("coleccion").alias("_c"), F.col("key").alias("_k"), "_held"
        ),
        (contested["etapa"] == F.col("_e")) & (contested["coleccion"] == F.col("_c")) & contested["key"].eqNullSafe(F.col("_k")),
    ).drop("_e", "_c", "_k")
    contested_path = os.path.join(run_dir, "contested")
    contested.write.mode("overwrite").parquet(contested_path)
    contested = spark.read.parquet(contested_path)

    cuts = contested.select("lote", F.col("_static_cut").alias("_cut")).distinct()
    round_no = 0
    while True:
        round_no += 1
        c = contested.join(cuts, "lote")
        accepted = c.where(F.col("_cut").isNull() | (F.col("seq") < F.col("_cut")))
        first_accepted = accepted.groupBy(*COLLECTION, "key").agg(F.min("_order").alias("_first_order"))
        probe = contested.join(
            first_accepted.select(
                F.col("etapa").alias("_e"), F.col("coleccion").alias("_c"), F.col("key").alias("_k"), "_first_order"
            ),
            (contested["etapa"] == F.col("_e"))
            & (contested["coleccion"] == F.col("_c"))
            & contested["key"].eqNullSafe(F.col("_k")),
            "left",
        )
        conflict = F.col("_held") | (F.col("_first_order") < F.col("_order"))
        new_cuts = probe.groupBy("lote").agg(
            F.least(F.first("_static_cut"), F.min(F.when(conflict, F.col("seq")))).alias("_cut")
        )
        path = os.path.join(run_dir, f"round-{round_no}")
        new_cuts.write.mode("overwrite").parquet(path)
        new_cuts = spark.read.parquet(path)
        changed = (
            new_cuts.alias("n")
            .join(cuts.alias("o"), "lote", "full")
            .where(~F.col("n._cut").eqNullSafe(F.col("o._cut")))
            .limit(1)
            .count()
        )
        cuts = new_cuts
        if changed == 0:
            break

    final = docs.join(cuts.withColumnRenamed("_cut", "_dyn_cut"), "lote", "left").withColumn(
        "_cut",
        F.when(F.col("_dyn_cut").isNotNull(), F.col("_dyn_cut")).otherwise(F.col("_static_cut")),
    )
    final = final.withColumn(
        "_cut", F.when(F.col("_static_cut").isNotNull(), F.least("_cut", "_static_cut")).otherwise(F.col("_cut"))
    )
    status = (
        F.when(F.col("_cut").isNull() | (F.col("seq") < F.col("_cut")), F.lit(ACCEPTED))
        .when(F.col("seq") == F.col("_cut"), F.lit(REJECTED))
        .otherwise(F.lit(NOT_ATTEMPTED))
    )
    unique_reason = F.array(reason(F.col("unique_path"), "unique")).cast(REASONS_TYPE)
    reasons = (
        F.when(F.col("status") != REJECTED, F.array().cast(REASONS_TYPE))
        .when(F.col("_valid"), unique_reason)
        .otherwise(F.col("reasons"))
    )
    out = final.withColumn("status", status).withColumn("reasons", reasons)
    return out.drop("_valid", "_keyed", "_repeat", "_static_fail", "_static_cut", "_dyn_cut", "_cut", "_order")
