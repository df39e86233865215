"""Contract rules on small documents made up for the tests, including odd ones."""

import pytest
from pyspark.sql import functions as F

from vitrina.plans import contracts as C
from vitrina.plans.validation import verdicts


def judge(spark, contract, docs):
    rows = [(1, i + 1, contract.etapa, contract.coleccion, d, None) for i, d in enumerate(docs)]
    df = spark.createDataFrame(rows, "lote bigint, seq int, etapa int, coleccion string, documento string, recibido timestamp")
    got = verdicts(df, [contract]).select("seq", "status", "reasons").collect()
    return {r.seq: (r.status, [(x.path, x.rule) for x in r.reasons]) for r in got}


# Made-up documents: names, phones and emails below are invented for the tests.
GOOD_CUSTOMER = (
    '{"id_cliente": 1500.00, "nombre_cliente": {"primer_nombre": "Ana", "apellido_paterno": "Ruiz"},'
    ' "contacto": {"telefono": ["5550001111", "+52 5550001112"], "correo": "ana.ruiz@example.com"},'
    ' "rfc": "ÑAB010101XY1", "direcciones": {"id_direccion": 7}}'
)


def test_customer_rules(spark):
    docs = [
        GOOD_CUSTOMER,
        '{"id_cliente": 1.5, "nombre_cliente": {"primer_nombre": "A", "apellido_paterno": "B"},'
        ' "contacto": {"telefono": ["5550001111"], "correo": "a_b@example.com"}}',
        '{"id_cliente": "7", "nombre_cliente": null, "contacto": {"telefono": [], "correo": "x@example.com"}}',
        '{"nombre_cliente": {"primer_nombre": "A"}, "contacto": {"telefono": ["1", null, "1", "2"], "correo": "y@example.co"},'
        ' "autenticaciones": {"usuario": "u"}}',
        '{"a": 1, "a": 2}',
        '{"nombre_cliente": {"primer_nombre": "A", "apellido_paterno": "B"}} {"x": 1}',
        '[1, 2]',
        '{"nombre_cliente": {"primer_nombre": "A", "apellido_paterno": "B"},'
        ' "contacto": {"telefono": ["5550001111"], "correo": "ana.ruiz@example.com"}}',
        '{"nombre_cliente": {"primer_nombre": "A", "apellido_paterno": "B"},'
        ' "contacto": {"telefono": ["5550001111\\n"], "correo": "z@example.com\\n"}, "id_cliente": 3000000000}',
    ]
    got = judge(spark, C.CUSTOMERS, docs)
    assert got[1] == ("accepted", [])
    assert got[2] == ("rejected", [("contacto.correo", "pattern"), ("id_cliente", "type")])
    assert got[3] == ("rejected", [("contacto.telefono", "minItems"), ("id_cliente", "type"), ("nombre_cliente", "type")])
    assert got[4] == (
        "rejected",
        [
            ("autenticaciones.contrasena", "required"),
            ("contacto.telefono", "maxItems"),
            ("contacto.telefono", "uniqueItems"),
            ("contacto.telefono[0]", "pattern"),
            ("contacto.telefono[1]", "type"),
            ("contacto.telefono[2]", "pattern"),
            ("contacto.telefono[3]", "pattern"),
            ("nombre_cliente.apellido_paterno", "required"),
        ],
    )
    assert got[5] == ("rejected", [("", "parse")])
    assert got[6] == ("rejected", [("", "parse")])
    assert got[7] == ("rejected", [("", "parse")])
    assert got[8] == ("rejected", [("contacto.correo", "unique")])
    assert got[9] == ("rejected", [("id_cliente", "type")])


def test_ranges_enums_and_dates(spark):
    got = judge(spark, C.DISCOUNTS, [
        '{"descripcion": "d", "porcentaje_descuento": 0, "fecha_inicio": "x", "fecha_fin": "y"}',
        '{"descripcion": "d", "porcentaje_descuento": 100.00, "fecha_inicio": "x", "fecha_fin": "y"}',
        '{"descripcion": "d", "porcentaje_descuento": -1, "fecha_inicio": "x", "fecha_fin": "y"}',
        '{"descripcion": "d", "porcentaje_descuento": 101, "fecha_inicio": "x", "fecha_fin": "y"}',
        '{"descripcion": "d", "porcentaje_descuento": 12.5, "fecha_inicio": "x", "fecha_fin": null}',
    ])
    assert got[1] == got[2] == ("accepted", [])
    assert got[3] == ("rejected", [("porcentaje_descuento", "minimum")])
    assert got[4] == ("rejected", [("porcentaje_descuento", "maximum")])
    assert got[5] == ("rejected", [("fecha_fin", "type"), ("porcentaje_descuento", "type")])
    got = judge(spark, C.PRODUCTS, [
        '{"nombre_producto": "p", "modelo": "m", "precio": 1, "stock": -3, "id_categoria": 1, "estado_producto": "vendido"}',
        '{"nombre_producto": "p", "modelo": "m", "precio": 1, "stock": 1, "id_categoria": 1, "estado_producto": "Disponible"}',
    ])
    assert got[1] == ("accepted", [])
    assert got[2] == ("rejected", [("estado_producto", "enum")])
    got = judge(spark, C.V2_ORDERS, [
        '{"id_pedido": 1, "fecha_pedido": "2024-02-29T10:00:00Z", "total_pedido": 1e3, "tiempos_entrega": [{"tiempo_llegada": "2024-13-45"}]}',
        '{"id_pedido": 1, "fecha_pedido": "2023-02-29", "total_pedido": "9", "tiempos_entrega": [{"tiempo_llegada": "2024-2-9"}, 5]}',
    ])
    assert got[1] == ("accepted", [])
    assert got[2] == ("rejected", [
        ("fecha_pedido", "type"), ("tiempos_entrega[0].tiempo_llegada", "pattern"), ("tiempos_entrega[1]", "type"),
        ("total_pedido", "type"),
    ])


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_all_documents_match_bruteforce(spark, data_root, sf):
    from tests.bruteforce import judge_all

    table = spark.read.parquet(f"{data_root}/{sf}/documentos_json.parquet")
    got = {
        (r.lote, r.seq): (r.status, [(x.path, x.rule) for x in r.reasons])
        for r in verdicts(table).select("lote", "seq", "status", "reasons").collect()
    }
    rows = table.dropDuplicates(["lote", "seq"]).select("lote", "seq", "etapa", "coleccion", "documento").collect()
    expected = judge_all([tuple(r) for r in rows], C.BY_COLLECTION)
    assert set(got) == set(expected)
    wrong = {k: (got[k], expected[k]) for k in expected if got[k] != expected[k]}
    assert not wrong, list(wrong.items())[:5]


def test_verdicts_do_not_depend_on_partitioning(spark, data_root):
    table = spark.read.parquet(f"{data_root}/odd/documentos_json.parquet")
    a = verdicts(table, [C.CUSTOMERS]).select("lote", "seq", "status", F.to_json("reasons").alias("r"))
    b = verdicts(table.repartition(7), [C.CUSTOMERS]).select("lote", "seq", "status", F.to_json("reasons").alias("r"))
    assert sorted(a.collect()) == sorted(b.collect())
