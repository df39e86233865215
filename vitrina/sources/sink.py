"""Writing documents as JSON Lines and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.documents import document_column


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One JSON object per line, keys in column order, null fields left out (``write.text``)."""
    df.select(document_column(df).alias("value")).write.mode(mode).text(path)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a JSON Lines folder as ``documento`` text."""
    return spark.read.text(path).withColumnRenamed("value", "documento")


def json_sink_round_trip(df: DataFrame, key: str, path: str) -> DataFrame:
    """Write ``df`` as JSON Lines at ``path`` and return ``key`` and each line read back."""
    write_json_lines(df, path)
    lines = read_json_lines(df.sparkSession, path)
    return lines.select(
        F.get_json_object("documento", f"$.{key}").cast(df.schema[key].dataType).alias(key), "documento"
    )
