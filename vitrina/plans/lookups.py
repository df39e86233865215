"""The store's lookups over its tables and collections.

Parameters that the reports take from the data (for example "the first phone of the earliest
supplier document") are read as one scalar row; the lookups themselves are pushed filters or
per-row list predicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions import variant as V
from vitrina.operators.lookups import active_on, by_compound, by_element, by_key, by_keys, clustered_write, in_period, write_element_index
from vitrina.sources.json_documents import DOC_KEY, parse_documents
from vitrina.sources.tables import DOCUMENT_BATCHES, read_table


def key_lookup(spark: SparkSession, root: str, id_proveedor: int = 1) -> DataFrame:
    """All purchases of one supplier."""
    return by_key(read_table(spark, root, "compras"), "id_proveedor", id_proveedor)


def date_range_lookup(spark: SparkSession, root: str, start="2024-11-01", end="2024-12-31") -> DataFrame:
    """Orders placed within [start, end]."""
    return in_period(read_table(spark, root, "pedidos"), "fecha_pedido", start, end)


def active_discounts_on_date(spark: SparkSession, root: str, day="2024-12-15") -> DataFrame:
    """Discount campaigns in force on ``day``."""
    return active_on(read_table(spark, root, "descuentos"), "fecha_inicio", "fecha_fin", day)


def compound_lookup(spark: SparkSession, root: str, estado: str | None = None, municipio: str | None = None,
                    leading_only: bool = False) -> DataFrame:
    """Supplier addresses by state and municipality, or by state alone.

    Without parameters the state and municipality of the address with the smallest id are used.
    """
    table = read_table(spark, root, "direcciones_proveedores")
    if estado is None:
        first = table.agg(F.min(F.struct("id_direccion_proveedor", "estado", "municipio")).alias("m")).first()["m"]
        estado, municipio = first["estado"], first["municipio"]
    return by_compound(table, estado=estado, municipio=None if leading_only else municipio)


def clustered_orders(spark: SparkSession, root: str, out_path: str, num_files: int | None = None) -> DataFrame:
    """Rewrite ``pedidos`` ordered by ``fecha_pedido`` at ``out_path`` and read it back."""
    clustered_write(read_table(spark, root, "pedidos"), "fecha_pedido", out_path, num_files)
    return spark.read.parquet(out_path)


def _suppliers_v3(spark: SparkSession, root: str) -> DataFrame:
    t = read_table(spark, root, DOCUMENT_BATCHES)
    return parse_documents(t.where((F.col("etapa") == 3) & (F.col("coleccion") == "proveedores")))


def _first_of(df: DataFrame, value: str):
    """The value from the row with the smallest (lote, seq); ``None`` when there is none."""
    row = df.where(F.col(value).isNotNull()).agg(F.min(F.struct(*DOC_KEY, value)).alias("m")).first()["m"]
    return None if row is None else row[value]


def _strings(array: Column) -> Column:
    """A list of variants as text, with null for every element that is no text."""
    return F.transform(V.as_array(array), lambda e: F.when(V.is_string(e), V.as_string(e)))


def _first_indexed(spark: SparkSession, index: str, only: str = "true"):
    """The value that comes first by document and place."""
    row = spark.read.parquet(index).where(only).agg(F.min(F.struct(*DOC_KEY, "lugar", "valor")).alias("m")).first()["m"]
    return None if row is None else row["valor"]


def array_value_lookup(spark: SparkSession, root: str, index: str, phone: str | None = None) -> DataFrame:
    """Supplier documents whose phone list holds ``phone``, found in a table of phones written to ``index``.

    Without a parameter, the first phone of the earliest document that starts with one is looked up.
    """
    phones = _strings(V.field(V.field(F.col("doc"), "contacto"), "telefono"))
    write_element_index(_suppliers_v3(spark, root), phones, DOC_KEY, index)
    return by_element(spark, index, phone or _first_indexed(spark, index, "lugar = 0"), DOC_KEY)


def suppliers_with_address(parsed: DataFrame, estado: str, municipio: str, pais: str) -> DataFrame:
    """Distinct documents with one embedded address matching all three values."""
    lst = V.as_array(V.field(F.col("doc"), "direcciones"))

    def same(e, name, value):
        x = V.field(e, name)
        return V.is_string(x) & (V.as_string(x) == F.lit(value))

    hit = F.exists(lst, lambda e: same(e, "estado", estado) & same(e, "municipio", municipio) & same(e, "pais", pais))
    staged = parsed.select(*DOC_KEY, F.coalesce(hit, F.lit(False)).alias("_hit"))
    return staged.dropDuplicates(DOC_KEY).where("_hit").select(*DOC_KEY)


def embedded_lookup(spark: SparkSession, root: str, estado=None, municipio=None, pais=None) -> DataFrame:
    parsed = _suppliers_v3(spark, root)
    if estado is None:
        first = F.get(V.as_array(V.field(F.col("doc"), "direcciones")), 0)
        parts = [V.field(first, n) for n in ("estado", "municipio", "pais")]
        all_strings = V.is_string(parts[0]) & V.is_string(parts[1]) & V.is_string(parts[2])
        triple = F.when(all_strings, F.struct(*[V.as_string(p).alias(n) for p, n in zip(parts, ("estado", "municipio", "pais"))]))
        found = _first_of(parsed.select(*DOC_KEY, triple.alias("_t")), "_t")
        if found is None:
            return parsed.select(*DOC_KEY).where(F.lit(False))
        estado, municipio, pais = found["estado"], found["municipio"], found["pais"]
    return suppliers_with_address(parsed, estado, municipio, pais)


def suppliers_by_address_id(spark: SparkSession, root: str, index: str, address_id: str | None = None) -> DataFrame:
    """Supplier documents that embed the address ``address_id``, each once, as they were sent.

    The address ids are written to a table at ``index``.  Without a parameter, the first address id of
    the earliest document that has one is looked up.
    """
    addresses = V.as_array(V.field(F.col("doc"), "direcciones"))
    ids = F.transform(addresses, lambda e: F.when(V.is_string(V.field(e, "id_direcciones")), V.as_string(V.field(e, "id_direcciones"))))
    parsed = _suppliers_v3(spark, root)
    write_element_index(parsed, ids, DOC_KEY, index)
    found = by_element(spark, index, address_id or _first_indexed(spark, index), DOC_KEY)
    return parsed.select(*DOC_KEY, "documento").join(found, DOC_KEY, "left_semi").dropDuplicates(DOC_KEY)


def reviews_of_listed_products(spark: SparkSession, root: str) -> DataFrame:
    """All reviews of the products that are marked as defective."""
    listed = read_table(spark, root, "productos").where("estado_producto = 'defectuoso'").select("id_producto")
    return by_keys(read_table(spark, root, "resenas"), "id_producto", listed)
