"""Documents that arrive in any order, with decisions that later arrivals can revise.

Arriving documents are judged by their contract and kept.  What becomes of them also depends on other
documents: a batch stops at its first failure, and a unique key belongs to whoever comes first.  Such
decisions are taken over all arrivals at once, so they do not depend on the order of arrival.  Where a
document turns up late and changes earlier decisions, the runs that hold them are written again.

A store is loaded either this way or by ``vitrina.plans.loading.load_batches``, not by both.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators.load import ordered_load
from vitrina.plans import contracts as C
from vitrina.plans.loading import arrival_order, stage_run
from vitrina.plans.validation import judged_documents
from vitrina.sources import collections as store
from vitrina.sources.json_documents import DOC_KEY

ARRIVED = "arrived"
ARRIVED_SCHEMA = (
    "lote bigint, seq int, etapa int, coleccion string, documento string, recibido timestamp, "
    "reasons array<struct<path:string,rule:string>>, key string, unique_path string"
)


def keep_arrivals(rows: DataFrame, root: str, part: str) -> None:
    """Judge document rows by their contracts and keep them as ``part``, in place of an earlier part of that name.

    The cost depends on ``rows`` alone, however much has arrived before.
    """
    judged_documents(rows).drop("ok").write.mode("overwrite").parquet(os.path.join(root, ARRIVED, f"part={part}"))


def decide_arrivals(spark: SparkSession, root: str) -> None:
    """Bring the collections, the quarantine and the log under ``root`` in line with all that has arrived.

    Documents that arrived twice count once.  Decisions need keys and verdicts only; texts are read
    again for the runs that change: one for all new documents, and each earlier one with a revised document.
    """
    store.recover(spark, root, C.ALL)
    arrived = store.read_if_exists(spark, os.path.join(root, ARRIVED), ARRIVED_SCHEMA)
    known = F.struct("etapa", "coleccion", "recibido", "key", "unique_path", "reasons")
    documents = arrived.groupBy(*DOC_KEY).agg(F.min(known).alias("own")).select(*DOC_KEY, "own.*")
    state = os.path.join(root, store.STATE, uuid.uuid4().hex)
    log = store.batch_log(spark, root).select(*DOC_KEY, F.struct("status", "reasons").alias("was"), "run_id")
    now = F.struct("status", "reasons")
    ordered_load(documents, arrival_order(), state).join(log, DOC_KEY, "left").withColumn("changed", ~F.col("was").eqNullSafe(now)).withColumn(
        "run_id", F.coalesce("run_id", F.lit(uuid.uuid4().hex))
    ).drop("was").write.parquet(f"{state}/decided")
    decided = spark.read.parquet(f"{state}/decided")
    texts = arrived.select(*DOC_KEY, "documento")
    for (run_id,) in decided.where("changed").select("run_id").distinct().collect():  # seldom more than the new run
        own = decided.where(F.col("run_id") == run_id)
        stage_run(own.join(texts, DOC_KEY).dropDuplicates(DOC_KEY), root, run_id)
    store.remove_own(spark, state)
