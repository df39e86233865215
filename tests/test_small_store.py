"""Jobs on a small invented store, with every expected row written out by hand."""

import json
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vitrina.plans import jobs

GOOD_DISCOUNT = {"id_descuento": 1, "descripcion": "d", "porcentaje_descuento": 1.5, "fecha_inicio": "2024-01-01", "fecha_fin": "2024-02-01T00:00:00Z"}
ADDRESS = "estado string, municipio string, localidad string, calle string, codigo_postal string, descripcion_adicional string"

# (batch, place, version, collection, text).  Names, numbers and credentials are made up for the test.
DOCUMENTS = [
    (1, 1, 3, "pedidos", '{"fecha_pedido": "2024-01-01", "descuento_total": 0, "id_estado_pedido": 1, "id_tiempos_entrega": 2}'),
    (1, 1, 3, "pedidos", '{"fecha_pedido": "2024-01-01", "descuento_total": 0, "id_estado_pedido": 1, "id_tiempos_entrega": 2}'),
    (1, 2, 3, "pedidos", '{"fecha_pedido": null, "Descuento_total": 1, "id_estado_pedido": "7", "total_pedido": 1500.00, "id_cliente": 3000000000, "total_general": 1.5}'),
    (1, 3, 3, "pedidos", "[]"),
    (2, 1, 3, "clientes", '{"nombre_cliente": {"primer_nombre": "A", "apodo": "B"}, "contacto": {"telefono": ["5", "5"]}, "autenticaciones": {"usuario": "u"}, "direcciones": {"id_direccion": 1}}'),
    (2, 2, 3, "clientes", '{"contacto": {"telefono": [null, 5, "5", 6]}, "autenticaciones": 7, "Rfc": "x"}'),
    (2, 3, 3, "clientes", '{"contacto": {"telefono": "5"}}'),
    (2, 4, 3, "clientes", "no document"),
    (2, 5, 3, "clientes", '{"contacto": {"telefono": []}}'),
    (3, 1, 2, "productos_compras", json.dumps({"descuentos": [GOOD_DISCOUNT, 5, GOOD_DISCOUNT | {"id_descuento": "1"}]})),
    (3, 2, 2, "productos_compras", '{"descuentos": {}}'),
    (4, 1, 2, "pedidos", '{"tiempos_entrega": [{"tiempo_llegada": "2024-13-45"}, {"tiempo_llegada": "2024-2-9"}, {"tiempo_llegada": 5}, {"tiempo_llegada": "2024-01-01"}]}'),
    (5, 1, 3, "proveedores", '{"contacto": {"telefono": ["+52 55", "1"]}, "direcciones": [{"estado": "E", "municipio": "M", "pais": "P", "id_direcciones": "a1"}]}'),
    (5, 2, 3, "proveedores", '{"contacto": {"telefono": ["55"]}, "direcciones": [{"estado": "E", "municipio": "N", "pais": "P"}, {"estado": "F", "municipio": "M", "pais": "P"}]}'),
    (5, 3, 3, "proveedores", '{"contacto": {"telefono": ["1", "+52 55"]}, "direcciones": [{"estado": "X", "municipio": "M", "pais": "P"}, {"estado": "E", "municipio": "M", "pais": "P", "id_direcciones": "a1"}]}'),
    (6, 1, 3, "categorias", '{"id_categoria": 1, "nombre_categoria": "Audio"}'),
    (6, 2, 3, "margen_ganancia", '{"id_margen": 1, "porcentaje": 12.5}'),
    (6, 3, 3, "tipos_devolucion", '{"id_tipo_devolucion": 1, "descripcion": "Roto"}'),
]
PERSON = "nombre string, apellido_paterno string, apellido_materno string, telefono string, correo string, rfc string, nombre_empresa string"
SUPPLIER = PERSON.replace("nombre string, a", "nombre_proveedor string, a", 1).replace("telefono", "telefono_proveedor").replace("correo", "correo_proveedor")
TABLES = {
    "documentos_json": ("lote bigint, seq int, etapa int, coleccion string, documento string", DOCUMENTS),
    "clientes": (f"id_cliente bigint, {PERSON}", [(1, "Ana", "Paz", None, "55", "a@x.mx", "R", "N"), (2, *[None] * 7)]),
    "direcciones": (f"id_direccion bigint, id_cliente bigint, {ADDRESS}", [(10, 1, *"EMLC0D"), (11, 1, *"EMLC0D"), (12, 2, *"EMLC0D")]),
    "autenticaciones": ("id_cliente bigint, usuario string, contrasena string", [(1, "ana", "made-up")]),
    "proveedores": (f"id_proveedor bigint, {SUPPLIER}", [(1, "Bo", "Li", None, "77", "b@x.mx", "R1", "N1"), (2, *[None] * 7), (3, "No", "Address", *[None] * 5)]),
    "direcciones_proveedores": (f"id_direccion_proveedor bigint, id_proveedor bigint, {ADDRESS}", [(20, 1, *"EMLC0D"), (21, 2, *[None] * 6)]),
    "descuentos": (
        "id_descuento bigint, descripcion string, porcentaje_descuento decimal(18,2), fecha_inicio date, fecha_fin date",
        [(1, '10 "off"\n', Decimal("10.50"), date(2024, 1, 31), date(2024, 3, 1)), (2, *[None] * 4)],
    ),
    "compras": ("id_compra bigint, fecha_compra date, precio_compra decimal(18,2), id_proveedor bigint", [(5, date(2024, 3, 1), Decimal(3), 1), (6, date(2024, 3, 2), Decimal(1), 1)]),
    "pedidos": (
        "id_pedido bigint, fecha_pedido date, total_pedido decimal(18,2), descuento_total decimal(18,2), id_tiempo_llegada bigint",
        [(1, date(2024, 1, 30), Decimal(9), Decimal(1), 3), (2, None, None, None, 3), (3, date(2024, 1, 30), None, None, None)],
    ),
    "productos": ("id_producto bigint, estado_producto string", [(1, "defectuoso"), (2, "nuevo"), (3, None)]),
    "categorias": ("id_categoria bigint, nombre_categoria string", [(1, " Audio"), (2, None)]),
    "margenes_ganancia": ("id_margen_ganancia bigint, margen_ganancia decimal(18,2)", [(1, Decimal("12.50"))]),
    "tipos_devolucion": ("id_tipo_devolucion bigint, descripcion string", [(1, "Roto")]),
    "resenas": ("id_resena bigint, id_producto bigint", [(1, 1), (2, 2), (3, 1), (4, None)]),
}


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("store"))
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def plain(value):
    """Rows, nested ones too, as plain tuples, which print alike whatever their columns are called."""
    if isinstance(value, list):
        return [plain(x) for x in value]
    return tuple(map(plain, value)) if isinstance(value, tuple) else value


EXPECTED = {
    "check_required": [(1, 1, []), (1, 2, ["descuento_total", "id_tiempos_entrega"]), (1, 3, None)],
    "check_type": [(1, 1, []), (1, 2, ["fecha_pedido", "id_cliente", "id_estado_pedido", "total_general"]), (1, 3, None)],
    "check_nested": [(2, 1, True, ["autenticaciones.contrasena"]), (2, 2, False, []), (2, 3, False, []), (2, 4, None, None), (2, 5, False, [])],
    "check_array_size": [(2, 1, 2, True), (2, 2, 4, False), (2, 5, 0, False)],
    "check_unique_items": [(2, 1, False), (2, 2, True), (2, 5, True)],
    "undeclared_fields": [(2, 1, ["direcciones", "nombre_cliente.apodo"]), (2, 2, ["Rfc"]), (2, 3, []), (2, 4, None), (2, 5, [])],
    "check_items": [(3, 1, [1, 2]), (3, 2, [])],
    "check_date_shape": [(4, 1, 0, "2024-13-45", True), (4, 1, 1, "2024-2-9", False), (4, 1, 3, "2024-01-01", True)],
    "array_value_lookup": [(5, 1), (5, 3)],
    "embedded_lookup": [(5, 1), (5, 3)],
    "suppliers_by_address_id": [(5, 1), (5, 3)],
    "export_categories": [(1, " Audio"), (2, None)],
    "export_margins": [(1, Decimal("12.50"))],
    "export_return_types": [(1, "Roto")],
    "nest_paths": [(1, ("Ana", "Paz", None), ("55", "a@x.mx")), (2, None, None)],
    "export_customers": [
        (1, ("Ana", "Paz", None), (["55"], "a@x.mx"), "R", "N", (10,), ("ana", "made-up")),
        (1, ("Ana", "Paz", None), (["55"], "a@x.mx"), "R", "N", (11,), ("ana", "made-up")),
    ],
    "export_suppliers_embedded": [
        (1, ("Bo", "Li", None), (["77"], "b@x.mx"), (20, *"EMLC0D")),
        (2, None, ([], None), (21, *[None] * 6)),
    ],
    "export_suppliers_referenced": [(1, ("Bo", "Li", None), (["77"], "b@x.mx"), "R1", "N1", 20), (2, None, ([], None), None, None, 21)],
    "embed_delivery_times": [(1, ["2024-02-02"]), (2, []), (3, [])],
    "embed_line_discounts": [(5, [1]), (6, [])],
    "reviews_of_listed_products": [(1, 1), (3, 1)],
}
#: What to compare where a result has more columns than the case is about.
COMPARED = {
    "embed_delivery_times": ["id_pedido", "tiempos_entrega.tiempo_llegada"],
    "embed_line_discounts": ["id_producto_compra", "descuentos.id_descuento"],
    "suppliers_by_address_id": ["lote", "seq"],
    "reviews_of_listed_products": ["id_resena", "id_producto"],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_rows(spark, store, name):
    found = getattr(jobs, name)(spark, store).select(*COMPARED.get(name, ["*"]))
    assert sorted(map(plain, found.collect()), key=repr) == sorted(EXPECTED[name], key=repr)


def test_rows_become_json_objects_without_null_fields(spark, store):
    found = {r.id_descuento: json.loads(r.documento) for r in jobs.row_to_json(spark, store).collect()}
    assert found == {
        1: {"id_descuento": 1, "descripcion": '10 "off"\n', "porcentaje_descuento": 10.5, "fecha_inicio": "2024-01-31", "fecha_fin": "2024-03-01"},
        2: {"id_descuento": 2},
    }
