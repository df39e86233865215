"""Lookups that secondary indexes would serve, as filters Spark pushes into Parquet scans.

Equality and range predicates on top-level and nested struct fields reach the scan as
``PushedFilters`` and skip row groups by their statistics; ``clustered_write`` lays a table out
so that such skipping is effective, ``write_z_ordered`` for two columns at once.  Predicates over
list elements (``array_contains``, ``exists``) cannot be pushed and scan the column;
``write_element_index`` keeps the elements in a table of their own, where equality is pushed again.
"""

from __future__ import annotations

import datetime as dt

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def by_key(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value``; null never matches."""
    return df.where(F.col(column) == F.lit(value))


def by_keys(df: DataFrame, column: str, keys: DataFrame, key_column: str | None = None) -> DataFrame:
    """Rows whose ``column`` is one of the values of a table of keys (a semi join)."""
    k = keys.select(F.col(key_column or column).alias("_key")).distinct()
    return df.join(k, df[column] == k["_key"], "left_semi")


def _as_date(value) -> Column:
    if isinstance(value, (dt.date, dt.datetime)):
        return F.lit(value)
    return F.to_date(F.lit(str(value)))


def in_period(df: DataFrame, column: str, start, end) -> DataFrame:
    """Rows with ``start <= column <= end``; null dates never match, ``end < start`` matches none."""
    return df.where((F.col(column) >= _as_date(start)) & (F.col(column) <= _as_date(end)))


def active_on(df: DataFrame, start_col: str, end_col: str, day) -> DataFrame:
    """Rows whose [start, end] period contains ``day``; a null end or reversed period never does."""
    d = _as_date(day)
    return df.where((F.col(start_col) <= d) & (F.col(end_col) >= d))


def by_compound(df: DataFrame, **equal) -> DataFrame:
    """Rows equal on every given column (a full or leading compound key); ``None`` values are
    left out of the key, so ``by_compound(df, estado=e, municipio=None)`` uses the leading key."""
    cond = None
    for name, value in equal.items():
        if value is None:
            continue
        c = F.col(name) == F.lit(value)
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def clustered_write(
    df: DataFrame,
    column: str,
    path: str,
    num_files: int | None = None,
    mode: str = "overwrite",
) -> None:
    """Write ``df`` as Parquet files covering disjoint ranges of ``column``, each sorted by it.

    Rows with a null ``column`` are written to files of their own, so that no range file mixes
    them with dated rows.  ``num_files`` defaults to the session's shuffle partition count.
    """
    spark = df.sparkSession
    n = num_files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    dated = df.where(F.col(column).isNotNull())
    undated = df.where(F.col(column).isNull())
    dated.repartitionByRange(n, F.col(column)).sortWithinPartitions(column).write.mode(mode).parquet(path)
    undated.write.mode("append").parquet(path)


def write_element_index(rows: DataFrame, elements: Column, keys: Sequence[str], path: str, num_files: int | None = None) -> None:
    """Write ``(valor, *keys, lugar)`` for every list element that is not null, ordered by value.

    ``lugar`` is the element's place in its list, from 0.
    """
    index = rows.select(*keys, F.posexplode(elements).alias("lugar", "valor")).where("valor is not null")
    clustered_write(index.select("valor", *keys, "lugar"), "valor", path, num_files)


def by_element(spark: SparkSession, path: str, value, keys: Sequence[str]) -> DataFrame:
    """The keys of rows whose list holds ``value``, each once, from the index at ``path``."""
    return spark.read.parquet(path).where(F.col("valor") == F.lit(value)).select(*keys).distinct()


#: Different values of a column that set the borders of its ranks, and the bits of a rank.
RANK_SAMPLE, RANK_BITS = 10_000, 8


def _rank(df: DataFrame, column: str) -> Column:
    """About where a value stands among the different values of ``column``, from 0 to 255; null ranks first.

    The borders come from the values with the smallest hashes, at most ``RANK_SAMPLE`` of them.
    """
    sample = df.select(column).where(F.col(column).isNotNull()).distinct().orderBy(F.xxhash64(column)).limit(RANK_SAMPLE)
    values = [r[0] for r in sample.orderBy(column).collect()]
    ranks = 1 << RANK_BITS
    borders = sorted({values[len(values) * i // ranks] for i in range(1, ranks)}) if values else []
    if not borders:
        return F.lit(0)
    kind = df.schema[column].dataType
    return F.coalesce(F.size(F.filter(F.array(*(F.lit(b).cast(kind) for b in borders)), lambda b: b <= F.col(column))), F.lit(0))


def write_z_ordered(df: DataFrame, first: str, second: str, path: str, num_files: int | None = None) -> None:
    """Write ``df`` so that a filter on either column skips most files.

    Rows are ordered along a Z-curve: the bits of both columns' ranks take turns, so a file covers a small
    rectangle of values.  Strings and dates work like numbers, however unevenly they are spread.
    """
    spark = df.sparkSession
    n = num_files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranked = df.withColumns({"_z_first": _rank(df, first), "_z_second": _rank(df, second)})
    bit = lambda c, i: F.shiftleft(F.shiftright(c, i).bitwiseAND(1), i + (i + 1 if c == "_z_first" else i))
    z = sum((bit(c, i) for i in range(RANK_BITS) for c in ("_z_first", "_z_second")), F.lit(0))
    placed = ranked.withColumn("_z", z).drop("_z_first", "_z_second")
    placed.repartitionByRange(n, "_z", first, second).sortWithinPartitions("_z", first, second).drop("_z").write.parquet(path)
