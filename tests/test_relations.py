"""Joins, embedding and references on the store's tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from vitrina.plans import jobs


def test_embedded_lists_explode_to_their_children(spark, data_root):
    root = f"{data_root}/odd"
    docs = jobs.embed_supplier_children(spark, root)
    assert docs.count() == spark.read.parquet(f"{root}/proveedores.parquet").count()
    addresses = docs.select("id_origen", F.explode("direcciones").alias("d")).select(
        "id_origen", F.col("d.id_direccion").alias("id"), "d.calle"
    )
    raw = spark.read.parquet(f"{root}/direcciones_proveedores.parquet").where("id_proveedor IS NOT NULL")
    prov = spark.read.parquet(f"{root}/proveedores.parquet").select("id_proveedor")
    raw = raw.join(prov, "id_proveedor", "left_semi").select(
        F.col("id_proveedor").alias("id_origen"), F.col("id_direccion_proveedor").alias("id"), "calle"
    )
    assert Counter(addresses.collect()) == Counter(raw.collect())
    purchases = docs.select("id_origen", F.explode("compras").alias("c")).select("id_origen", "c.id_compra")
    raw_c = spark.read.parquet(f"{root}/compras.parquet").join(prov, "id_proveedor", "left_semi")
    assert Counter(purchases.collect()) == Counter(
        raw_c.select(F.col("id_proveedor").alias("id_origen"), "id_compra").collect()
    )
    ids = [r.id_proveedor for r in docs.select("id_proveedor").collect()]
    assert all(len(i) == 24 and int(i, 16) >= 0 for i in ids)
    assert len(set(ids)) == len(ids)


def test_lists_are_sorted_and_childless_parents_get_empty_lists(spark, data_root):
    docs = jobs.embed_supplier_children(spark, f"{data_root}/odd").collect()
    for d in docs:
        ids = [c.id_compra for c in d.compras]
        assert ids == sorted(ids)
        assert d.direcciones is not None and d.compras is not None


def test_resolve_reference_flags_orphans(spark, data_root):
    root = f"{data_root}/odd"
    out = {r.id_devolucion: r for r in jobs.resolve_reference(spark, root).collect()}
    orders = {r.id_pedido for r in spark.read.parquet(f"{root}/pedidos.parquet").select("id_pedido").collect()}
    for r in spark.read.parquet(f"{root}/devoluciones.parquet").collect():
        got = out[r.id_devolucion]
        assert got.orphan == (r.id_pedido is not None and r.id_pedido not in orders)
        assert (got.pedido is None) == (r.id_pedido not in orders)


def test_json_sink_round_trip(spark, data_root):
    import json

    root = f"{data_root}/odd"
    back = {r.id_producto: json.loads(r.documento) for r in jobs.json_sink(spark, root).collect()}
    for r in spark.read.parquet(f"{root}/productos.parquet").collect():
        doc = back[r.id_producto]
        for k, v in r.asDict().items():
            if v is None:
                assert k not in doc
            elif k == "precio":
                assert f"{v:.2f}" == f"{doc[k]:.2f}"
            else:
                assert doc[k] == v


def test_document_id_is_stable_and_distinct(spark, data_root):
    a = {r.id_proveedor: r.doc_id for r in jobs.document_id(spark, f"{data_root}/sf0.01").collect()}
    b = {r.id_proveedor: r.doc_id for r in jobs.document_id(spark, f"{data_root}/sf0.001").collect()}
    assert all(a[k] == b[k] for k in set(a) & set(b))
    assert len(set(a.values())) == len(a)


def test_export_and_validate_customers_rejects_second_address(spark, data_root):
    out = jobs.export_and_validate_customers(spark, f"{data_root}/sf0.001").collect()
    by_email = Counter()
    for r in out:
        if r.status == "accepted":
            email = __import__("json").loads(r.documento)["contacto"].get("correo")
            by_email[email] += 1
    assert all(n == 1 for n in by_email.values())
