"""Single-rule checks, each over a whole table or a whole collection's documents.

Checks on relational tables return one row per stored row with a nullable verdict (null when
the checked value is null).  Checks on documents return one row per distinct (lote, seq); all
verdicts are computed before repeated copies are dropped, so filters on verdicts stay above the
deduplicating aggregate instead of being pushed back into the variant expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions import variant as V
from vitrina.functions.documents import json_array, nest_columns
from vitrina.functions.patterns import (
    COMPANY_NAME,
    DATE_SHAPE,
    EMAIL_LOOSE,
    EMAIL_STRICT,
    PHONE,
    PRODUCT_STATES,
    TAX_ID,
    matches,
)
from vitrina.operators.unique import conflicts_with_earlier
from vitrina.plans import contracts as C
from vitrina.sources.json_documents import DOC_KEY, parse_documents
from vitrina.sources.tables import DOCUMENT_BATCHES, read_table


# ---- relational tables ---------------------------------------------------------------------


def pattern_check(df: DataFrame, key: str, value: str, pattern: str, name: str = "ok") -> DataFrame:
    return df.select(key, value, matches(F.col(value), pattern).alias(name))


def check_phone(spark: SparkSession, root: str) -> DataFrame:
    return pattern_check(read_table(spark, root, "clientes"), "id_cliente", "telefono", PHONE)


def check_email(spark: SparkSession, root: str) -> DataFrame:
    c = read_table(spark, root, "clientes")
    return c.select(
        "id_cliente",
        "correo",
        matches(F.col("correo"), EMAIL_LOOSE).alias("loose_ok"),
        matches(F.col("correo"), EMAIL_STRICT).alias("strict_ok"),
    )


def check_tax_id(spark: SparkSession, root: str) -> DataFrame:
    return pattern_check(read_table(spark, root, "clientes"), "id_cliente", "rfc", TAX_ID)


def check_company_name(spark: SparkSession, root: str) -> DataFrame:
    return pattern_check(read_table(spark, root, "proveedores"), "id_proveedor", "nombre_empresa", COMPANY_NAME)


def check_enum(spark: SparkSession, root: str) -> DataFrame:
    p = read_table(spark, root, "productos")
    return p.select("id_producto", "estado_producto", F.col("estado_producto").isin(*PRODUCT_STATES).alias("ok"))


def check_range(spark: SparkSession, root: str) -> DataFrame:
    d = read_table(spark, root, "descuentos")
    return d.select(
        "id_descuento", "porcentaje_descuento", F.col("porcentaje_descuento").between(0, 100).alias("ok")
    )


def email_conflicts(clientes: DataFrame) -> DataFrame:
    """``conflict`` when a customer with a smaller id holds exactly the same email (nulls are one
    value).  Skew-safe: the first holder per email comes from a pre-aggregated ``min``."""
    base = clientes.select("id_cliente", "correo")
    return conflicts_with_earlier(base, ["correo"], ["id_cliente"], ["id_cliente"]).select(
        "id_cliente", "correo", "conflict"
    )


def unique_key(spark: SparkSession, root: str) -> DataFrame:
    return email_conflicts(read_table(spark, root, "clientes"))


def project_rename(spark: SparkSession, root: str) -> DataFrame:
    p = read_table(spark, root, "pedidos")
    return p.select("id_pedido", "fecha_pedido", "id_cliente", F.col("id_tiempo_llegada").alias("id_tiempos_entrega"))


def nest_paths(spark: SparkSession, root: str) -> DataFrame:
    c = read_table(spark, root, "clientes")
    return c.select(
        "id_cliente",
        *nest_columns(
            {
                "nombre_cliente.primer_nombre": F.col("nombre"),
                "nombre_cliente.apellido_paterno": F.col("apellido_paterno"),
                "nombre_cliente.apellido_materno": F.col("apellido_materno"),
                "contacto.telefono": F.col("telefono"),
                "contacto.correo": F.col("correo"),
            }
        ),
    )


def json_array_phones(spark: SparkSession, root: str) -> DataFrame:
    c = read_table(spark, root, "clientes")
    return c.select("id_cliente", json_array(F.col("telefono")).alias("telefono"))


# ---- documents -----------------------------------------------------------------------------


def _collection(spark: SparkSession, root: str, etapa: int, coleccion: str) -> DataFrame:
    t = read_table(spark, root, DOCUMENT_BATCHES)
    return parse_documents(t.where((F.col("etapa") == etapa) & (F.col("coleccion") == coleccion)))


def _dedupe(df: DataFrame) -> DataFrame:
    return df.dropDuplicates(DOC_KEY)


def _path(doc: Column, *names: str) -> Column:
    x = doc
    for n in names:
        x = V.field(x, n)
    return x


def missing_fields(parsed: DataFrame, names: list[str]) -> DataFrame:
    """Sorted names among ``names`` absent from each document; null for non-objects."""
    doc = F.col("doc")
    missing = F.array_compact(F.array(*[F.when(V.field(doc, n).isNull(), F.lit(n)) for n in sorted(names)]))
    return parsed.select(*DOC_KEY, F.when(F.col("ok"), missing).alias("missing"))


def check_required(spark: SparkSession, root: str) -> DataFrame:
    required = [f.name for f in C.ORDERS.fields if f.required]
    return _dedupe(missing_fields(_collection(spark, root, 3, "pedidos"), required))


def wrong_types(parsed: DataFrame, fields) -> DataFrame:
    """Sorted names of present fields whose value breaks the declared type; null for non-objects."""
    doc = F.col("doc")
    bad = []
    for f in sorted(fields, key=lambda f: f.name):
        x = V.field(doc, f.name)
        bad.append(F.when(x.isNotNull() & ~V.has_type(x, f.type), F.lit(f.name)))
    return parsed.select(*DOC_KEY, F.when(F.col("ok"), F.array_compact(F.array(*bad))).alias("wrong_type"))


def check_type(spark: SparkSession, root: str) -> DataFrame:
    return _dedupe(wrong_types(_collection(spark, root, 3, "pedidos"), C.ORDERS.fields))


def check_nested(spark: SparkSession, root: str) -> DataFrame:
    """Credentials are checked only when present as an object."""
    parsed = _collection(spark, root, 3, "clientes")
    auth = V.field(F.col("doc"), "autenticaciones")
    present = V.is_object(auth)
    bad = F.array_compact(
        F.array(
            *[
                F.when(~V.is_string(V.field(auth, n)), F.lit(f"autenticaciones.{n}"))
                for n in ("contrasena", "usuario")
            ]
        )
    )
    out = parsed.select(
        *DOC_KEY,
        F.when(F.col("ok"), present).alias("present"),
        F.when(F.col("ok"), F.when(present, bad).otherwise(F.array().cast("array<string>"))).alias("bad"),
    )
    return _dedupe(out)


def bad_discount_items(parsed: DataFrame) -> DataFrame:
    """0-based positions of discount items that break their sub-schema."""
    item = C.V2_PURCHASE_LINES.field_at("descuentos").items
    lst = V.field(F.col("doc"), "descuentos")
    arr = V.as_array(lst)

    def broken(e: Column) -> Column:
        members_ok = None
        for f in item.properties:
            x = V.field(e, f.name)
            ok = x.isNotNull() & V.has_type(x, f.type)
            members_ok = ok if members_ok is None else members_ok & ok
        return ~(V.is_object(e) & members_ok)

    positions = F.filter(
        F.transform(arr, lambda e, i: F.when(broken(e), i)), lambda p: p.isNotNull()
    )
    bad = F.when(V.is_array(lst), positions).otherwise(F.array().cast("array<int>"))
    return parsed.select(*DOC_KEY, F.when(F.col("ok"), bad).alias("bad_items"))


def check_items(spark: SparkSession, root: str) -> DataFrame:
    return _dedupe(bad_discount_items(_collection(spark, root, 2, "productos_compras")))


def _phone_list(parsed: DataFrame) -> DataFrame:
    lst = _path(F.col("doc"), "contacto", "telefono")
    return parsed.select(*DOC_KEY, "doc", V.is_array(lst).alias("_is_list"), V.as_array(lst).alias("_items"))


def check_array_size(spark: SparkSession, root: str) -> DataFrame:
    phones = _phone_list(_collection(spark, root, 3, "clientes"))
    out = phones.select(*DOC_KEY, "_is_list", F.size("_items").alias("n"))
    return (
        _dedupe(out)
        .where("_is_list")
        .select(*DOC_KEY, F.col("n").cast("int").alias("n"), F.col("n").between(1, 3).alias("ok"))
    )


def check_unique_items(spark: SparkSession, root: str) -> DataFrame:
    phones = _phone_list(_collection(spark, root, 3, "clientes"))
    as_text = F.transform(F.col("_items"), lambda e: F.to_json(e))
    out = phones.select(*DOC_KEY, "_is_list", (F.size(F.array_distinct(as_text)) == F.size(as_text)).alias("ok"))
    return _dedupe(out).where("_is_list").select(*DOC_KEY, "ok")


def check_date_shape(spark: SparkSession, root: str) -> DataFrame:
    """One row per delivery estimate whose arrival day is a string, with its shape verdict."""
    parsed = _collection(spark, root, 2, "pedidos")
    lst = V.field(F.col("doc"), "tiempos_entrega")
    items = F.when(V.is_array(lst), V.as_array(lst))
    exploded = parsed.select(*DOC_KEY, F.posexplode(items).alias("pos", "_item"))
    arrival = V.field(F.col("_item"), "tiempo_llegada")
    staged = exploded.select(*DOC_KEY, "pos", arrival.alias("_arrival"))
    verdicts = staged.select(
        *DOC_KEY,
        F.col("pos").cast("int").alias("pos"),
        V.is_string(F.col("_arrival")).alias("_is_string"),
        V.as_string(F.col("_arrival")).alias("tiempo_llegada"),
        matches(V.as_string(F.col("_arrival")), DATE_SHAPE).alias("ok"),
    )
    return (
        verdicts.dropDuplicates([*DOC_KEY, "pos"])
        .where("_is_string")
        .select(*DOC_KEY, "pos", "tiempo_llegada", "ok")
    )


def _declared_names(fields) -> list[str]:
    return sorted(f.name for f in fields)


def undeclared_paths(parsed: DataFrame, contract) -> DataFrame:
    """Sorted dotted paths of fields a contract does not declare, at the root and inside the
    declared objects when they are objects; an undeclared object is listed once."""
    doc = F.col("doc")
    parts = []

    def keys_of(x: Column) -> Column:
        return F.map_keys(F.try_variant_get(x, "$", "map<string,variant>"))

    def extra(x: Column, fields, prefix: str) -> Column:
        names = F.array_except(keys_of(x), F.array(*[F.lit(n) for n in _declared_names(fields)]))
        return F.transform(names, lambda n: F.concat(F.lit(prefix), n))

    parts.append(extra(doc, contract.fields, ""))
    for f in contract.fields:
        if f.type == "object":
            x = V.field(doc, f.name)
            parts.append(
                F.when(V.is_object(x), extra(x, f.properties, f.name + ".")).otherwise(F.array().cast("array<string>"))
            )
    found = F.array_sort(F.array_distinct(F.concat(*parts)))
    return parsed.select(*DOC_KEY, F.when(F.col("ok"), found).alias("extra"))


def undeclared_fields(spark: SparkSession, root: str) -> DataFrame:
    return _dedupe(undeclared_paths(_collection(spark, root, 3, "clientes"), C.CUSTOMERS))
