"""The store's relational tables, read from one Parquet file or folder per table under a root."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RELATIONAL_TABLES = (
    "clientes",
    "direcciones",
    "autenticaciones",
    "proveedores",
    "direcciones_proveedores",
    "productos",
    "pedidos",
    "compras",
    "devoluciones",
    "resenas",
    "descuentos",
    "categorias",
    "margenes_ganancia",
    "tipos_devolucion",
)
DOCUMENT_BATCHES = "documentos_json"


def table_path(root: str, name: str) -> str:
    """``<root>/<name>.parquet`` when it exists, else ``<root>/<name>`` (a table folder)."""
    candidate = os.path.join(root, f"{name}.parquet")
    if "://" in root or os.path.exists(candidate):
        return candidate
    return os.path.join(root, name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A whole table as stored: every row, column and type, with no filter or cleaning."""
    return spark.read.parquet(table_path(root, name))


def table_scan(spark: SparkSession, root: str, name: str = "pedidos") -> DataFrame:
    return read_table(spark, root, name)
