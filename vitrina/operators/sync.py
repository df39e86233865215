"""Bringing a stored table in line with its source by writing only what differs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Parts of a stored table; a part is written anew if anything in it differs.
PARTS = 64


def store_parts(rows: DataFrame, key: str, path: str, parts: int = PARTS, mode: str = "error") -> None:
    """Write ``rows`` in ``parts`` folders by the hash of ``key``."""
    placed = rows.withColumn("part", F.pmod(F.xxhash64(key), F.lit(parts)).cast("int"))
    placed.repartition("part").write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(path)


def differences(stored: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """``(key, cambio, fila)`` for every row that differs; ``key`` is unique on both sides.

    ``cambio`` is ``inserted`` (only in the source), ``deleted`` (only stored) or ``replaced``; null equals
    only null.  ``fila`` is the source's row, null where it has none.
    """
    whole = lambda rows, name: rows.select(F.col(key), F.struct(*source.columns).alias(name))
    both = whole(stored, "antes").join(whole(source, "fila"), key, "full").where(~F.col("antes").eqNullSafe(F.col("fila")))
    change = F.when(F.col("antes").isNull(), "inserted").when(F.col("fila").isNull(), "deleted").otherwise("replaced")
    return both.select(key, change.alias("cambio"), "fila")


def apply_differences(changes: DataFrame, source: DataFrame, key: str, path: str, parts: int = PARTS) -> None:
    """Write the parts of the table at ``path`` that ``changes`` touch as the source has them.

    All that is written comes from ``source``, so a run that stopped halfway is simply repeated: what it
    had not written, or had half written, differs again.
    """
    part = F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")
    touched = [r[0] for r in changes.select(part).distinct().collect()]  # at most ``parts``
    # A part that loses its last row would not be written; a row without a key keeps it in place.
    empty = source.sparkSession.createDataFrame([(p,) for p in touched], "part int")
    rows = source.withColumn("part", part).where(F.col("part").isin(touched)).unionByName(empty, allowMissingColumns=True)
    rows.repartition("part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(path)


def stored_rows(table: DataFrame, key: str) -> DataFrame:
    """The rows of a table written by ``store_parts``."""
    return table.where(F.col(key).isNotNull()).drop("part")
