"""Session-derived settings: where jobs write tables and checkpoints."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir")


def new_store_root(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the session's warehouse directory.

    The warehouse directory is the cluster's shared table location, so every executor and a
    restarted driver see the same files.
    """
    base = warehouse(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "vitrina", job, uuid.uuid4().hex)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's reliable checkpoint folder, from the context or ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    return None


def reuse(df):
    """``df`` materialized with a reliable checkpoint when the session names a checkpoint folder,
    so that a result read by two branches of a plan is computed once; otherwise ``df`` itself."""
    if checkpoint_dir(df.sparkSession) is None:
        return df
    return df.checkpoint(eager=True)


def settle(df: DataFrame) -> DataFrame:
    """``df`` computed once and written as a table, so that it outlives executors.

    The table goes to the folder that the session names in ``spark.checkpoint.dir``; where none is
    named, to one under the warehouse folder.  All machines share both.
    """
    spark = df.sparkSession
    shared = (
        spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.checkpoint.dir", None)
        or spark.conf.get("spark.sql.warehouse.dir") + "/_checkpoints"
    )
    path = f"{shared}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
