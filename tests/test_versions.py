"""Latest documents and upgraded customers, with every expected row written out by hand."""

import json
from datetime import datetime

import pytest
from vitrina.plans import jobs

# Names, phones and digests are made up for the test.
V1 = {"id_cliente": 1, "nombreCliente": {"primerNombre": "Ana", "apellidoPaterno": "Paz", "apellidoMaterno": "Ruiz", "apodo": "A"}, "telefono": ["5512345678"], "correo": "ana@x.1", "nota": [1]}
V2 = {"id_cliente": 5, "nombre": "Bo", "apellido_paterno": "Li", "apellido_materno": "Wu", "telefono": "5587654321", "correo": "bo@example.mx", "contacto": "old", "extra": None}
CREDENTIALS = {"usuario": "bo", "contrasena": "made-up", "id_cliente": 5, "id_autenticacion": 9}
DAY = datetime(2024, 1, 1)
ROWS = [
    (1, 1, 1, "clientes", V1, DAY),
    (1, 1, 1, "clientes", V1, DAY),
    (1, 2, 1, "clientes", {"telefono": ["5512345678"]}, DAY),  # breaks its own contract
    (1, 3, 1, "clientes", {"nombreCliente": V1["nombreCliente"]}, DAY),
    (2, 1, 2, "clientes", V2, DAY),
    (2, 2, 2, "clientes", V2 | {"id_cliente": 6}, DAY),
    (3, 1, 2, "autenticaciones", {"usuario": "no digest", "id_cliente": 5}, DAY),
    (3, 2, 2, "autenticaciones", CREDENTIALS, DAY),
    (3, 3, 2, "autenticaciones", CREDENTIALS | {"usuario": "later"}, DAY),
    (4, 1, 3, "categorias", {"id_categoria": 1, "nombre_categoria": "Audio"}, datetime(2024, 1, 3)),
    (5, 1, 3, "categorias", {"id_categoria": 1, "nombre_categoria": "Audio"}, datetime(2024, 1, 2)),
    (5, 2, 3, "categorias", {"nombre_categoria": "No id"}, DAY),
    (5, 3, 3, "categorias", {"nombre_categoria": "No id"}, DAY),
    (5, 4, 3, "categorias", {"id_categoria": "1", "nombre_categoria": "Wrong type"}, datetime(2025, 1, 1)),
    (6, 1, 3, "tipos_devolucion", {"id_tipo_devolucion": 1, "descripcion": "Roto"}, DAY),
    (6, 2, 3, "tipos_devolucion", {"id_tipo_devolucion": 1, "descripcion": "Rota"}, DAY),
]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("versions"))
    rows = [(*r[:4], json.dumps(r[4]).replace('"id_categoria": 1,', '"id_categoria": 1.00,'), r[5]) for r in ROWS]
    spark.createDataFrame(rows, "lote bigint, seq int, etapa int, coleccion string, documento string, recibido timestamp").write.parquet(f"{root}/documentos_json.parquet")
    return root


def test_single_inserts_need_a_valid_document_and_a_free_email(spark, store):
    found = {(r.lote, r.seq): (r.status, [tuple(x) for x in r.reasons]) for r in jobs.insert_one_document(spark, store).collect()}
    assert found == {(1, 1): ("accepted", []), (1, 2): ("rejected", [("nombreCliente", "required")]), (1, 3): ("accepted", [])}


def test_violation_summary_counts_documents(spark, store):
    found = {tuple(r) for r in jobs.violation_summary(spark, store).collect()}
    assert found == {
        (1, "clientes", "nombreCliente", "required", 1), (2, "autenticaciones", "contrasena", "required", 1),
        (3, "categorias", "nombre_categoria", "unique", 2), (3, "categorias", "id_categoria", "type", 1),
    }


def test_latest_documents(spark, store):
    found = sorted((r.coleccion, r.id, r.lote, r.seq, r.n_versiones) for r in jobs.latest_documents(spark, store).fillna("none", ["id"]).collect())
    assert found == [("categorias", "1", 4, 1, 2), ("categorias", "none", 5, 2, 1), ("categorias", "none", 5, 3, 1), ("tipos_devolucion", "1", 6, 2, 2)]


def test_upgraded_customers(spark, store):
    found = {(r.lote, r.seq): r for r in jobs.upgrade_customer_documents(spark, store).collect()}
    name = {"primer_nombre": "Ana", "apellido_paterno": "Paz", "apellido_materno": "Ruiz", "apodo": "A"}
    upgraded = {
        "id_cliente": 5, "nombre_cliente": {"primer_nombre": "Bo", "apellido_paterno": "Li", "apellido_materno": "Wu"},
        "contacto": {"telefono": ["5587654321"], "correo": "bo@example.mx"}, "autenticaciones": {"usuario": "bo", "contrasena": "made-up"}, "extra": None,
    }
    without = {k: v for k, v in upgraded.items() if k != "autenticaciones"} | {"id_cliente": 6}
    assert {k: json.loads(r.documento) for k, r in found.items()} == {
        (1, 1): {"id_cliente": 1, "nombre_cliente": name, "contacto": {"telefono": ["5512345678"], "correo": "ana@x.1"}, "nota": [1]},
        (1, 3): {"nombre_cliente": name, "contacto": {}}, (2, 1): upgraded, (2, 2): without,
    }
    assert {k: (r.etapa, r.status) for k, r in found.items()} == {(1, 1): (1, "rejected"), (1, 3): (1, "rejected"), (2, 1): (2, "accepted"), (2, 2): (2, "rejected")}
    reasons = {k: [tuple(x) for x in r.reasons] for k, r in found.items()}
    assert reasons[2, 2] == [("contacto.correo", "unique")] and ("contacto.correo", "pattern") in reasons[1, 1] and ("contacto.telefono", "required") in reasons[1, 3]
