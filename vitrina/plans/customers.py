"""Customers as persons: registered more than once, or shared without saying who they are."""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Callable
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.patterns import EMAIL_STRICT, PHONE, TAX_ID
from vitrina.operators.components import components
from vitrina.session import settle
from vitrina.sources.collections import write_at_once
from vitrina.sources.tables import read_table

#: Tax ids that stand for "the public" and "foreigners", which many customers give.
GENERIC_TAX_IDS = ("xaxx010101000", "xexx010101000")
#: Tables that refer to customers.
OWNED = ("direcciones", "autenticaciones", "pedidos", "resenas")


def _compared(value: str) -> Column:
    """A value without white space around it, in lower case; null where that leaves nothing."""
    return F.nullif(F.lower(F.regexp_replace(value, r"(?U)^\s+|\s+$", "")), F.lit(""))


def duplicate_groups(clientes: DataFrame) -> DataFrame:
    """``(id_cliente, id_principal, n_cuentas)`` for every customer.

    Customers with one email or one tax id belong together, and so do all that are linked over others;
    the smallest id stands for the group.  Each value links its customers to the smallest id among them,
    so a value that very many share costs no more than its rows.
    """
    tax_id = _compared("rfc")
    keys = {"correo": _compared("correo"), "rfc": F.when(~tax_id.isin(*GENERIC_TAX_IDS), tax_id)}
    values = reduce(DataFrame.unionByName, (clientes.select("id_cliente", F.lit(k).alias("kind"), v.alias("value")) for k, v in keys.items())).where("value is not null")
    first = values.groupBy("kind", "value").agg(F.min("id_cliente").alias("b"), F.count("*").alias("n")).where("n > 1")
    groups = components(values.join(first, ["kind", "value"]).select(F.col("id_cliente").alias("a"), "b"))
    named = clientes.select("id_cliente").join(groups, F.col("id_cliente") == F.col("node"), "left").select("id_cliente", F.coalesce("component", "id_cliente").alias("id_principal"))
    return named.join(named.groupBy("id_principal").agg(F.count("*").alias("n_cuentas")), "id_principal").select("id_cliente", "id_principal", "n_cuentas")


def merge_duplicate_customers(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Find groups of duplicates and write all that refers to them under ``path``, with one id for each group.

    Rows of no or an unknown customer are written as they are.
    """
    groups = settle(duplicate_groups(read_table(spark, root, "clientes")))
    moved = groups.where("id_cliente <> id_principal").select("id_cliente", "id_principal")

    def write(name: str) -> Callable[[], None]:
        rows = read_table(spark, root, name)
        new = rows.join(moved, "id_cliente", "left").withColumn("id_cliente", F.coalesce("id_principal", "id_cliente")).select(*rows.columns)
        return lambda: new.write.parquet(f"{path}/{name}.parquet")

    write_at_once(map(write, OWNED))
    return groups


def _syllables(n: int, count: int) -> str:
    """A word that can be spoken, from a large number."""
    word = ""
    for _ in range(count):
        n, at = divmod(n, 70)
        word += "bcdfglmnprstvz"[at // 5] + "aeiou"[at % 5]
    return word.capitalize()


def _letters(n: int, count: int) -> str:
    return "".join(chr(65 + n // 26**i % 26) for i in range(count))


#: For columns with a pattern: the pattern, and an invented value that fits it.
SHAPED: dict[str, tuple[str, Callable[[int], str]]] = {
    "telefono": (PHONE, lambda n: f"+{100 + n % 900} {n // 900 % 10**10:010}"),
    "correo": (EMAIL_STRICT, lambda n: f"{_syllables(n, 8).lower()}@example.mx"),
    "rfc": (TAX_ID, lambda n: f"{_letters(n, 4)}{n // 26**4 % 10**6:06}{_letters(n // 10**12, 3)}"),
}


def invented(value: str, column: str, key: bytes) -> str:
    """What stands for ``value``: always the same for one key and column, and telling nothing without the key."""
    n = int.from_bytes(hmac.digest(key, f"{column}:{value}".encode(), hashlib.sha256)[:16])
    if column not in SHAPED:
        return _syllables(n, 8)
    pattern, fitting = SHAPED[column]
    return fitting(n) if re.search(pattern, value, re.ASCII) else f"? {_syllables(n, 8)}"


def pseudonymize_customers(spark: SparkSession, root: str, key: str) -> DataFrame:
    """The customers under invented names, contacts and tax ids.

    Values without a visible character stay.  Telephones, emails and tax ids keep whether they fit their
    pattern.  A Python function does this, as ``key`` would otherwise stand in Spark's plans and logs.
    """
    secret = key.encode()

    def replaced(column: str) -> Column:
        @F.pandas_udf("string")
        def new(values: pd.Series) -> pd.Series:
            return values.map(lambda v: invented(v, column, secret) if v and v.strip() else v)

        return new(column).alias(column)

    rows = read_table(spark, root, "clientes")
    return rows.select(*(c if c == "id_cliente" else replaced(c) for c in rows.columns))
