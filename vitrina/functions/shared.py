"""Constant columns built once per Spark context.

Building a column costs calls into the JVM.  A constant that appears hundreds of times in a
contract's rules (an empty reason list, ``false``) is built once and reused; columns are
immutable, so sharing one object between expressions is safe.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column

_SHARED: dict = {}


def shared(name: str, build: Callable[[], Column]) -> Column:
    from pyspark import SparkContext

    key = (name, id(SparkContext._active_spark_context))
    if key not in _SHARED:
        _SHARED[key] = build()
    return _SHARED[key]
