"""Loading document batches into collections, and the store's load jobs.

Every job judges documents with ``vitrina.plans.validation``, stages the run's verdicts once
(``<root>/_runs/run_id=<id>``, which also cuts the lineage), then appends accepted documents to
the typed tables of their collections, rejected ones to the quarantine and finally all verdicts to the
batch log (see ``vitrina.sources.collections``).  Documents already in the log are skipped by batch and
position, so a batch delivered twice, or a rerun after a stop, loads nothing twice, and a batch that
arrives in parts loads whole.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators.contract import Contract
from vitrina.operators.load import ordered_load
from vitrina.operators.validate import REASONS_TYPE, reason
from vitrina.plans import contracts as C
from vitrina.plans.validation import apply_unique, judged_documents
from vitrina.sources import collections as store
from vitrina.sources.tables import DOCUMENT_BATCHES, read_table

#: Different keys of a load that are sent to every task at most: about 100 MB.
BROADCAST_KEYS = 1_000_000
STATUS_COLUMNS = ["lote", "seq", "etapa", "coleccion", "status", "reasons"]


def arrival_order() -> Column:
    """Batches load in order of their earliest arrival, ties broken by batch id."""
    return F.struct(F.min("recibido").alias("first_arrival"), F.min("lote").alias("lote"))


def batch_id_order() -> Column:
    return F.struct(F.min("lote").alias("lote"))


def load_batches(
    rows: DataFrame,
    root: str,
    contracts: Sequence[Contract] = C.ALL,
    ordered: bool = True,
    order: Column | None = None,
) -> DataFrame:
    """Load raw document rows into the collections under ``root`` and return this run's verdicts.

    Ordered loads stop each batch at its first failure (later documents are 'not_attempted');
    unordered loads keep every valid document whose unique key is free.  Keys already stored
    under ``root`` count as held.  Where an earlier part of a batch has failed, an ordered load does
    not attempt the documents after that place.
    """
    spark = rows.sparkSession
    store.recover(spark, root, C.ALL)
    log = store.batch_log(spark, root)
    new = rows.join(log.select("lote", "seq"), ["lote", "seq"], "left_anti")
    state = os.path.join(root, store.STATE, uuid.uuid4().hex)
    judged_path = os.path.join(state, "judged")
    judged_documents(new, contracts).write.parquet(judged_path)
    judged = spark.read.parquet(judged_path)
    held = keys_met(store.stored_keys(spark, root), judged)
    if ordered:
        failed = log.where("status = 'rejected'").groupBy("lote").agg(F.min("seq").alias("_failed_at"))
        judged = judged.join(failed, "lote", "left")
        after = F.coalesce(F.col("seq") > F.col("_failed_at"), F.lit(False))
        stopped = judged.where(after).withColumn("status", F.lit("not_attempted")).withColumn("reasons", F.array().cast(REASONS_TYPE))
        statuses = ordered_load(
            judged.where(~after), order if order is not None else arrival_order(), state, held
        ).unionByName(stopped)
    else:
        statuses = _unordered(judged, held)
    run_id = uuid.uuid4().hex
    stage_run(statuses, root, run_id)
    store.remove_own(spark, state)
    return store.batch_log(spark, root).where(F.col("run_id") == run_id).select(*STATUS_COLUMNS)


def keys_met(stored: DataFrame, judged: DataFrame, most: int = BROADCAST_KEYS) -> DataFrame:
    """The stored keys that valid documents in ``judged`` have too.

    While a load has at most ``most`` different keys, they go to where the stored keys are, so these
    are scanned but not shuffled, however many there are.
    """
    new = judged.where((F.size("reasons") == 0) & F.col("unique_path").isNotNull()).select("etapa", "coleccion", "key").distinct()
    if new.limit(most + 1).count() <= most:
        new = F.broadcast(new)
    same = (stored["etapa"] == new["etapa"]) & (stored["coleccion"] == new["coleccion"]) & stored["key"].eqNullSafe(new["key"])
    return stored.join(new, same, "left_semi")


def stage_run(statuses: DataFrame, root: str, run_id: str) -> None:
    """Stage decided documents as a run, commit it to the tables and drop the staged copy."""
    staged = os.path.join(root, store.RUNS, f"run_id={run_id}")
    statuses.select(
        "lote", "seq", "etapa", "coleccion", "documento", "recibido", "key", "unique_path", "status", "reasons"
    ).write.mode("overwrite").parquet(staged)
    store.commit_run(statuses.sparkSession, root, run_id, C.ALL)
    store.remove_own(statuses.sparkSession, staged)


def _unordered(judged: DataFrame, held: DataFrame) -> DataFrame:
    """Unique keys among valid documents in (lote, seq) order; a stored key is always taken.

    Only valid documents of collections with a unique key meet the stored keys; what they lose is
    carried back by batch and position.
    """
    out = apply_unique(judged)
    keyed = out.where("status = 'accepted' and unique_path is not null")
    held_keys = held.distinct()
    cond = (
        (keyed["etapa"] == held_keys["etapa"])
        & (keyed["coleccion"] == held_keys["coleccion"])
        & keyed["key"].eqNullSafe(held_keys["key"])
    )
    taken = keyed.join(held_keys, cond, "left_semi").select("lote", "seq", F.lit(True).alias("_taken"))
    unique_reason = F.array(reason(F.col("unique_path"), "unique")).cast(REASONS_TYPE)
    return (
        out.join(taken, ["lote", "seq"], "left")
        .withColumn("reasons", F.when(F.col("_taken"), unique_reason).otherwise(F.col("reasons")))
        .withColumn("status", F.when(F.col("_taken"), F.lit("rejected")).otherwise(F.col("status")))
        .drop("_taken")
    )


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, DOCUMENT_BATCHES)


def _only(table: DataFrame, contract: Contract) -> DataFrame:
    return table.where((F.col("etapa") == contract.etapa) & (F.col("coleccion") == contract.coleccion))


def load_document_batches(spark: SparkSession, root: str, store_root: str) -> DataFrame:
    """Every batch into its collection in arrival order, each stopped at its first failure."""
    return load_batches(_documents(spark, root), store_root).select(*STATUS_COLUMNS)


def load_counts(spark: SparkSession, store_root: str) -> DataFrame:
    """Documents per collection and status across all runs under ``store_root``."""
    return store.batch_log(spark, store_root).groupBy("etapa", "coleccion", "status").agg(F.count(F.lit(1)).alias("n"))


def insert_many_ordered(spark: SparkSession, root: str, store_root: str) -> DataFrame:
    """Version 3 customer batches in batch-id order, each kept up to its first failure."""
    rows = _only(_documents(spark, root), C.CUSTOMERS)
    out = load_batches(rows, store_root, [C.CUSTOMERS], ordered=True, order=batch_id_order())
    return out.select("lote", "seq", "status", "reasons")


def insert_many_unordered(spark: SparkSession, root: str, store_root: str) -> DataFrame:
    """Supplier address batches without stopping: every valid document whose id is free."""
    rows = _only(_documents(spark, root), C.SUPPLIER_ADDRESSES)
    out = load_batches(rows, store_root, [C.SUPPLIER_ADDRESSES], ordered=False)
    return out.select("lote", "seq", "status", "reasons")


def insert_one_document(spark: SparkSession, root: str, store_root: str) -> DataFrame:
    """Version 1 customers inserted one at a time in (lote, seq) order.

    Inserting documents singly in order is an unordered load in that order: each valid document
    is stored unless an earlier stored one holds its email.
    """
    rows = _only(_documents(spark, root), C.V1_CUSTOMERS)
    out = load_batches(rows, store_root, [C.V1_CUSTOMERS], ordered=False)
    return out.select("lote", "seq", "status", "reasons")


def validate_documents(spark: SparkSession, root: str, store_root: str) -> DataFrame:
    """Every document judged by its version's and collection's contract; accepted documents are
    written to their collections and rejected ones with their reasons to the quarantine."""
    return load_batches(_documents(spark, root), store_root, ordered=False).select(*STATUS_COLUMNS)


def generalized_path(path: Column) -> Column:
    """List positions written as ``[]``: ``contacto.telefono[2]`` becomes ``contacto.telefono[]``."""
    return F.regexp_replace(path, r"\[\d+\]", "[]")


def violation_summary_of(verdicts: DataFrame) -> DataFrame:
    """Rejected documents per (etapa, coleccion, generalized path, rule)."""
    rejected = verdicts.where(F.col("status") == "rejected").select(
        "etapa", "coleccion", "lote", "seq", F.explode("reasons").alias("r")
    )
    pairs = rejected.select(
        "etapa", "coleccion", "lote", "seq", generalized_path(F.col("r.path")).alias("path"), F.col("r.rule").alias("rule")
    ).distinct()
    return pairs.groupBy("etapa", "coleccion", "path", "rule").agg(F.count(F.lit(1)).alias("n_documents"))


def violation_summary(spark: SparkSession, root: str) -> DataFrame:
    from vitrina.plans.validation import verdicts

    return violation_summary_of(verdicts(_documents(spark, root)))


def collection_scan(spark: SparkSession, root: str, store_root: str) -> DataFrame:
    """The version 3 customers collection as the batch load leaves it."""
    if store.batch_log(spark, store_root).limit(1).count() == 0:
        load_batches(_documents(spark, root), store_root)
    return store.collection_scan(spark, store_root, C.CUSTOMERS)


def typed_collections(spark: SparkSession, root: str, store_root: str) -> DataFrame:
    """Every valid document in the typed table of its collection; returns the version 3 customers."""
    load_batches(_documents(spark, root), store_root, ordered=False)
    return store.collection(spark, store_root, C.CUSTOMERS).drop("recibido")
