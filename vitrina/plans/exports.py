"""The store's fourteen JSON exports: relational tables shaped as collection documents.

Each export returns typed columns in document order; ``vitrina.functions.documents.to_documents``
turns any of them into JSON text (null fields and all-null objects left out, dates as
``yyyy-MM-dd``, money with two decimals).  Values are copied unchanged: no trimming, case change
or cleaning.  Joins are inner: a supplier without addresses or a customer without an address or
credentials gives no document, and several matches give several documents.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.documents import json_array, nest_columns
from vitrina.sources.collections import write_at_once
from vitrina.sources.json_arrays import read_array_files, write_array_files
from vitrina.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def customers(clientes: DataFrame, direcciones: DataFrame, autenticaciones: DataFrame) -> DataFrame:
    """Customer documents: nested name and contact, one address id and the credentials."""
    c, d, a = clientes.alias("c"), direcciones.alias("d"), autenticaciones.alias("a")
    joined = c.join(d, F.col("c.id_cliente") == F.col("d.id_cliente")).join(
        a, F.col("c.id_cliente") == F.col("a.id_cliente")
    )
    return joined.select(
        F.col("c.id_cliente").alias("id_cliente"),
        *nest_columns(
            {
                "nombre_cliente.primer_nombre": F.col("c.nombre"),
                "nombre_cliente.apellido_paterno": F.col("c.apellido_paterno"),
                "nombre_cliente.apellido_materno": F.col("c.apellido_materno"),
            }
        ),
        F.struct(
            json_array(F.col("c.telefono")).alias("telefono"), F.col("c.correo").alias("correo")
        ).alias("contacto"),
        F.col("c.rfc").alias("rfc"),
        F.col("c.nombre_empresa").alias("nombre_empresa"),
        F.struct(F.col("d.id_direccion").alias("id_direccion")).alias("direcciones"),
        F.struct(
            F.col("a.usuario").alias("usuario"), F.col("a.contrasena").alias("contrasena")
        ).alias("autenticaciones"),
    )


def export_customers(spark: SparkSession, root: str) -> DataFrame:
    return customers(_t(spark, root, "clientes"), _t(spark, root, "direcciones"), _t(spark, root, "autenticaciones"))


ADDRESS_FIELDS = ["estado", "municipio", "localidad", "calle", "codigo_postal", "descripcion_adicional"]


def customer_addresses(direcciones: DataFrame) -> DataFrame:
    return direcciones.select("id_direccion", *ADDRESS_FIELDS)


def export_customer_addresses(spark: SparkSession, root: str) -> DataFrame:
    return customer_addresses(_t(spark, root, "direcciones"))


def export_purchases(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "compras").select("id_compra", "fecha_compra", "precio_compra", "id_proveedor")


def export_discounts(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "descuentos").select(
        "id_descuento", "descripcion", "porcentaje_descuento", "fecha_inicio", "fecha_fin"
    )


def orders(pedidos: DataFrame) -> DataFrame:
    """Orders as documents; the delivery-time reference is renamed, totals are copied."""
    return pedidos.select(
        "id_pedido",
        "fecha_pedido",
        "total_pedido",
        "descuento_total",
        "total_general",
        "id_estado_pedido",
        F.col("id_tiempo_llegada").alias("id_tiempos_entrega"),
        "id_cliente",
    )


def export_orders(spark: SparkSession, root: str) -> DataFrame:
    return orders(_t(spark, root, "pedidos"))


def export_reviews(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "resenas").select("id_resena", "fecha_resena", "comentario", "id_cliente", "id_producto")


def export_returns(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "devoluciones").select(
        "id_devolucion", "fecha_devolucion", "cantidad", "id_tipo_devolucion", "id_pedido"
    )


def supplier_addresses(direcciones_proveedores: DataFrame) -> DataFrame:
    return direcciones_proveedores.select(F.col("id_direccion_proveedor").alias("id_direccion"), *ADDRESS_FIELDS)


def export_supplier_addresses(spark: SparkSession, root: str) -> DataFrame:
    return supplier_addresses(_t(spark, root, "direcciones_proveedores"))


def products(productos: DataFrame) -> DataFrame:
    return productos.select(
        "id_producto", "nombre_producto", "modelo", "precio", "stock", "descripcion", "estado_producto", "id_categoria"
    )


def export_products(spark: SparkSession, root: str) -> DataFrame:
    return products(_t(spark, root, "productos"))


def supplier_name_and_contact(p: str = "p") -> list:
    """``nombre_proveedor`` (null when all parts are null) and ``contacto`` of a supplier row."""
    return [
        *nest_columns(
            {
                "nombre_proveedor.primer_nombre": F.col(f"{p}.nombre_proveedor"),
                "nombre_proveedor.apellido_paterno": F.col(f"{p}.apellido_paterno"),
                "nombre_proveedor.apellido_materno": F.col(f"{p}.apellido_materno"),
            }
        ),
        F.struct(
            json_array(F.col(f"{p}.telefono_proveedor")).alias("telefono"),
            F.col(f"{p}.correo_proveedor").alias("correo"),
        ).alias("contacto"),
    ]


def _suppliers_with_addresses(proveedores: DataFrame, direcciones_proveedores: DataFrame) -> DataFrame:
    p, d = proveedores.alias("p"), direcciones_proveedores.alias("d")
    return p.join(d, F.col("p.id_proveedor") == F.col("d.id_proveedor"))


def suppliers_embedded(proveedores: DataFrame, direcciones_proveedores: DataFrame) -> DataFrame:
    """One document per supplier-address pair, the address as a nested object."""
    joined = _suppliers_with_addresses(proveedores, direcciones_proveedores)
    address = F.struct(
        F.col("d.id_direccion_proveedor").alias("id_direccion"),
        *[F.col(f"d.{c}").alias(c) for c in ADDRESS_FIELDS],
    )
    return joined.select(
        F.col("p.id_proveedor").alias("id_proveedor"),
        *supplier_name_and_contact("p"),
        address.alias("direcciones_proveedores"),
    )


def export_suppliers_embedded(spark: SparkSession, root: str) -> DataFrame:
    return suppliers_embedded(_t(spark, root, "proveedores"), _t(spark, root, "direcciones_proveedores"))


def suppliers_referenced(proveedores: DataFrame, direcciones_proveedores: DataFrame) -> DataFrame:
    """One document per supplier-address pair holding only the address id."""
    joined = _suppliers_with_addresses(proveedores, direcciones_proveedores)
    return joined.select(
        F.col("p.id_proveedor").alias("id_proveedor"),
        *supplier_name_and_contact("p"),
        F.col("p.rfc").alias("rfc"),
        F.col("p.nombre_empresa").alias("nombre_empresa"),
        F.col("d.id_direccion_proveedor").alias("id_direccion"),
    )


def export_suppliers_referenced(spark: SparkSession, root: str) -> DataFrame:
    return suppliers_referenced(_t(spark, root, "proveedores"), _t(spark, root, "direcciones_proveedores"))


def export_categories(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "categorias").select("id_categoria", "nombre_categoria")


def export_margins(spark: SparkSession, root: str) -> DataFrame:
    """Profit margins under the names that their collection declares."""
    return _t(spark, root, "margenes_ganancia").select(F.col("id_margen_ganancia").alias("id_margen"), F.col("margen_ganancia").alias("porcentaje"))


def export_return_types(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "tipos_devolucion").select("id_tipo_devolucion", "descripcion")


#: The export that fills each collection.
BY_COLLECTION = {
    "categorias": export_categories,
    "clientes": export_customers,
    "direcciones_cliente": export_customer_addresses,
    "compras": export_purchases,
    "descuentos": export_discounts,
    "pedidos": export_orders,
    "resenas": export_reviews,
    "margen_ganancia": export_margins,
    "tipos_devolucion": export_return_types,
    "devoluciones": export_returns,
    "proveedores": export_suppliers_referenced,
    "direcciones_proveedores": export_supplier_addresses,
    "productos": export_products,
}


def export_array_files(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Write every collection as a folder of JSON array files under ``path`` and read all elements back."""
    write_at_once(partial(write_array_files, export(spark, root), f"{path}/{name}") for name, export in BY_COLLECTION.items())
    elements, _ = read_array_files(spark, f"{path}/*")
    return elements.select(F.substring_index(F.substring_index("archivo", "/", -2), "/", 1).alias("coleccion"), "documento")
