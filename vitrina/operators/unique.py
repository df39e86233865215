"""Unique keys without hot-key tasks.

The first row of each key (in a given order) is found with a grouped ``min`` over a struct, which
Spark pre-aggregates on the map side, so a key shared by a third of the rows costs one partial
row per input partition rather than one huge task.  The winners are then joined back on the
row's own identity columns, which are unique and spread evenly, never on the key itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    id_cols: Sequence[str],
    flag: str = "is_first",
) -> DataFrame:
    """``df`` plus boolean ``flag``: true for the first row of each key in ``order_cols`` order.

    A null key is one value: all rows with a null key form one group.  ``id_cols`` must identify
    rows uniquely.
    """
    carried = list(dict.fromkeys([*order_cols, *id_cols]))
    winners = (
        df.groupBy(*key_cols)
        .agg(F.min(F.struct(*[F.col(c) for c in carried])).alias("_first"))
        .select(*[F.col(f"_first.{c}").alias(c) for c in id_cols])
        .withColumn(flag, F.lit(True))
    )
    return df.join(winners, list(id_cols), "left").withColumn(
        flag, F.coalesce(F.col(flag), F.lit(False))
    )


def conflicts_with_earlier(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """``df`` plus ``conflict``: true when an earlier row (by ``order_cols``) has the same key."""
    return first_per_key(df, key_cols, order_cols, id_cols, "_first_of_key").withColumn(
        "conflict", ~F.col("_first_of_key")
    ).drop("_first_of_key")
