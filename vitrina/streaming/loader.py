"""The batch document load run as a stream.

Document rows are read with ``readStream``.  Each micro-batch is judged and kept (``foreachBatch``), at a
cost that does not grow with what came before; once the available input is consumed, the load's decisions
are brought up to date (``vitrina.plans.arrivals``).  So the result is that of the batch load over all rows,
whatever order they arrive in.  Spark's checkpoint folder records which input files each micro-batch
consumed, and a micro-batch that runs again replaces what it kept.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from vitrina.plans.arrivals import decide_arrivals, keep_arrivals
from vitrina.plans.loading import STATUS_COLUMNS
from vitrina.sources import collections as store

DOCUMENT_SCHEMA = (
    "lote bigint, seq int, etapa int, coleccion string, documento string, recibido timestamp"
)


def stream_source(path: str) -> str:
    """The streaming path for a table: a folder as is; a single Parquet file as a one-file glob
    (the file source lists folders or globs, not bare files)."""
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def stream_documents(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of document rows from Parquet files at ``source``."""
    source = stream_source(source)
    reader = spark.readStream.schema(DOCUMENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_stream_load(stream: DataFrame, store_root: str, checkpoint: str | None = None) -> None:
    """Load a stream of document rows into ``store_root`` until its available input is consumed.

    Run it again, with the same ``checkpoint``, whenever there is new input.
    """
    checkpoint = checkpoint or os.path.join(store_root, "_stream_checkpoint")
    source = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]

    def keep(batch: DataFrame, batch_id: int) -> None:
        keep_arrivals(batch, store_root, f"{source}-{batch_id}")

    query = stream.writeStream.foreachBatch(keep).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    decide_arrivals(stream.sparkSession, store_root)


def stream_load_result(spark: SparkSession, store_root: str) -> DataFrame:
    """Final status of every document loaded under ``store_root``."""
    return store.batch_log(spark, store_root).select(*STATUS_COLUMNS)
