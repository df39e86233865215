"""The store's twenty collection contracts, keyed by model version and collection name.

Version 3 is the current document model; versions 1 and 2 are earlier shapes of some
collections that still arrive in document batches.  Field comments describe each field.
"""

from __future__ import annotations

from vitrina.functions.patterns import (
    COMPANY_NAME,
    DATE_SHAPE,
    EMAIL_LOOSE,
    EMAIL_STRICT,
    PHONE,
    PRODUCT_STATES,
    TAX_ID,
)
from vitrina.operators.contract import Contract, Field


def s(name, required=False, comment="", **kw):
    return Field(name, "string", required, comment, **kw)


def i(name, required=False, comment="", **kw):
    return Field(name, "int", required, comment, **kw)


def phone_list(name, required=False, comment="Phone numbers, one to three, all different"):
    return Field(
        name,
        "array",
        required,
        comment,
        items=Field("", "string", pattern=PHONE),
        min_items=1,
        max_items=3,
        unique_items=True,
    )


def obj(name, required, comment, *props):
    return Field(name, "object", required, comment, properties=tuple(props))


def obj_list(name, required, comment, *props):
    return Field(name, "array", required, comment, items=Field("", "object", properties=tuple(props)))


# ---- version 1 -----------------------------------------------------------------------------

V1_CUSTOMERS = Contract(
    "contract_v1_customers",
    1,
    "clientes",
    (
        i("id_cliente", comment="Customer id"),
        obj(
            "nombreCliente",
            True,
            "Customer's full name",
            s("primerNombre", True, "First name"),
            s("apellidoPaterno", True, "Father's surname"),
            s("apellidoMaterno", True, "Mother's surname"),
        ),
        phone_list("telefono"),
        s("correo", comment="Email address", pattern=EMAIL_LOOSE),
        s("rfc", comment="Tax id (RFC)", pattern=TAX_ID),
        s("nombre_empresa", comment="Company name", pattern=COMPANY_NAME),
    ),
    unique="correo",
    comment="Customers, first document model",
)

V1_SUPPLIERS = Contract(
    "contract_v1_suppliers",
    1,
    "proveedores",
    (
        i("id_proveedor", comment="Supplier id"),
        obj(
            "nombreProveedor",
            True,
            "Supplier contact's full name",
            s("primerNombre", True, "First name"),
            s("apellidoPaterno", True, "Father's surname"),
            s("apellidoMaterno", True, "Mother's surname"),
        ),
        phone_list("telefono_proveedor"),
        s("correo_proveedor", comment="Email address", pattern=EMAIL_LOOSE),
        s("rfc", comment="Tax id (RFC)", pattern=TAX_ID),
        s("nombre_empresa", comment="Company name", pattern=COMPANY_NAME),
    ),
    unique="correo_proveedor",
    comment="Suppliers, first document model",
)

# ---- version 2 -----------------------------------------------------------------------------

V2_ORDERS = Contract(
    "contract_v2_orders",
    2,
    "pedidos",
    (
        i("id_pedido", True, "Order id"),
        Field("fecha_pedido", "date", True, "Order instant"),
        Field("total_pedido", "double", True, "Order total"),
        Field("total_descuento", "double", comment="Discount on the order"),
        obj_list(
            "tiempos_entrega",
            True,
            "Delivery estimates",
            s("tiempo_llegada", True, "Estimated arrival day, YYYY-MM-DD", pattern=DATE_SHAPE),
        ),
    ),
    comment="Orders with embedded delivery estimates",
)

V2_PURCHASE_LINES = Contract(
    "contract_v2_purchase_lines",
    2,
    "productos_compras",
    (
        i("id_producto_compra", True, "Purchase line id"),
        i("cantidad", True, "Units bought"),
        obj_list(
            "descuentos",
            True,
            "Discounts applied to the line",
            i("id_descuento", True, "Discount id"),
            s("descripcion", True, "Discount name"),
            Field("porcentaje_descuento", "double", True, "Discount percentage"),
            Field("fecha_inicio", "date", True, "First day of the campaign"),
            Field("fecha_fin", "date", True, "Last day of the campaign"),
        ),
    ),
    unique="id_producto_compra",
    comment="Purchase lines with embedded discounts",
)

V2_CUSTOMERS = Contract(
    "contract_v2_customers",
    2,
    "clientes",
    (
        i("id_cliente", True, "Customer id"),
        s("nombre", True, "First name"),
        s("apellido_paterno", True, "Father's surname"),
        s("apellido_materno", True, "Mother's surname"),
        s("telefono", True, "Phone number"),
        s("correo", True, "Email address"),
        s("rfc", comment="Tax id (RFC)"),
        s("nombre_empresa", comment="Company name"),
    ),
    comment="Flat customers; credentials are a separate collection",
)

V2_CREDENTIALS = Contract(
    "contract_v2_credentials",
    2,
    "autenticaciones",
    (
        i("id_autenticacion", comment="Credential id"),
        s("usuario", True, "User name"),
        s("contrasena", True, "Password digest"),
        i("id_cliente", True, "Customer the credentials belong to"),
    ),
    comment="Customer credentials, referring to a customer by id",
)

_V2_SUPPLIER_ADDRESS = (
    i("id_direccion", comment="Address id"),
    s("estado", True, "State"),
    s("municipio", True, "Municipality"),
    s("localidad", True, "Locality"),
    s("calle", True, "Street and number"),
    s("codigo_postal", True, "Postal code"),
    s("descripcion_adicional", comment="Delivery notes"),
)

V2_SUPPLIERS = Contract(
    "contract_v2_suppliers",
    2,
    "proveedores",
    (
        i("id_proveedor", True, "Supplier id"),
        s("nombre_proveedor", True, "Supplier contact's name"),
        s("telefono_proveedor", True, "Phone number"),
        s("correo_proveedor", True, "Email address"),
        s("rfc", comment="Tax id (RFC)"),
        s("nombre_empresa", comment="Company name"),
        obj_list("direcciones", False, "Supplier addresses", *_V2_SUPPLIER_ADDRESS),
        obj_list(
            "compras",
            False,
            "Purchases from the supplier",
            i("id_compra", True, "Purchase id"),
            Field("fecha_compra", "date", True, "Purchase instant"),
            Field("precio_compra", "decimal", True, "Price paid"),
            Field("margen_ganancia", "decimal", comment="Profit margin"),
        ),
    ),
    comment="Suppliers with embedded address and purchase lists",
)

# ---- version 3 -----------------------------------------------------------------------------

CATEGORIES = Contract(
    "contract_categories",
    3,
    "categorias",
    (i("id_categoria", comment="Category id"), s("nombre_categoria", True, "Category name")),
    unique="nombre_categoria",
    comment="Product categories",
)

CUSTOMERS = Contract(
    "contract_customers",
    3,
    "clientes",
    (
        i("id_cliente", comment="Customer id"),
        obj(
            "nombre_cliente",
            True,
            "Customer's full name",
            s("primer_nombre", True, "First name"),
            s("apellido_paterno", True, "Father's surname"),
            s("apellido_materno", comment="Mother's surname"),
        ),
        obj(
            "contacto",
            True,
            "Contact data",
            phone_list("telefono", True),
            s("correo", True, "Email address", pattern=EMAIL_STRICT),
        ),
        s("rfc", comment="Tax id (RFC)", pattern=TAX_ID),
        s("nombre_empresa", comment="Company name"),
        i("id_direccion", comment="Address id"),
        obj(
            "autenticaciones",
            False,
            "Login credentials",
            s("usuario", True, "User name"),
            s("contrasena", True, "Password digest"),
        ),
    ),
    unique="contacto.correo",
    comment="Customers with nested name, contact and credentials",
)

PURCHASES = Contract(
    "contract_purchases",
    3,
    "compras",
    (
        i("id_compra", comment="Purchase id"),
        s("fecha_compra", True, "Purchase date"),
        i("precio_compra", True, "Price paid, whole pesos"),
        i("id_proveedor", True, "Supplier id"),
    ),
    comment="Purchases from suppliers",
)

DISCOUNTS = Contract(
    "contract_discounts",
    3,
    "descuentos",
    (
        i("id_descuento", comment="Discount id"),
        s("descripcion", True, "Campaign name"),
        i("porcentaje_descuento", True, "Percentage, 0 to 100", minimum=0, maximum=100),
        s("fecha_inicio", True, "First day"),
        s("fecha_fin", True, "Last day"),
    ),
    comment="Discount campaigns",
)

RETURNS = Contract(
    "contract_returns",
    3,
    "devoluciones",
    (
        i("id_devolucion", comment="Return id"),
        s("fecha_devolucion", True, "Return date"),
        i("cantidad", comment="Units returned"),
        i("id_tipo_devolucion", True, "Return type id"),
        i("id_pedido", True, "Order id"),
    ),
    comment="Product returns",
)

CUSTOMER_ADDRESSES = Contract(
    "contract_customer_addresses",
    3,
    "direcciones_cliente",
    (
        i("id_direccion", True, "Address id"),
        s("estado", True, "State"),
        s("municipio", True, "Municipality"),
        s("localidad", comment="Locality"),
        s("calle", True, "Street and number"),
        s("codigo_postal", comment="Postal code"),
        s("descripcion_adicional", comment="Delivery notes"),
    ),
    comment="Customer addresses",
)

SUPPLIER_ADDRESSES = Contract(
    "contract_supplier_addresses",
    3,
    "direcciones_proveedores",
    (
        i("id_direccion", True, "Address id"),
        s("estado", True, "State"),
        s("municipio", True, "Municipality"),
        s("localidad", True, "Locality"),
        s("calle", True, "Street and number"),
        s("codigo_postal", True, "Postal code"),
        s("descripcion_adicional", comment="Delivery notes"),
    ),
    unique="id_direccion",
    comment="Supplier addresses",
)

MARGINS = Contract(
    "contract_margins",
    3,
    "margen_ganancia",
    (
        i("id_margen", comment="Margin id"),
        i("porcentaje", True, "Percentage, 0 to 100", minimum=0, maximum=100),
    ),
    comment="Profit margins",
)

ORDERS = Contract(
    "contract_orders",
    3,
    "pedidos",
    (
        i("id_pedido", comment="Order id"),
        s("fecha_pedido", True, "Order date"),
        i("total_pedido", comment="Order total"),
        i("descuento_total", True, "Discount on the order"),
        i("total_general", comment="Total after discount"),
        i("id_estado_pedido", True, "Order state id"),
        i("id_tiempos_entrega", True, "Delivery time id"),
        i("id_cliente", comment="Customer id"),
    ),
    comment="Orders",
)

PRODUCTS = Contract(
    "contract_products",
    3,
    "productos",
    (
        i("id_producto", comment="Product id"),
        s("nombre_producto", True, "Product name"),
        s("modelo", True, "Model"),
        i("precio", True, "Price, whole pesos"),
        i("stock", True, "Units in stock"),
        s("descripcion", comment="Description"),
        s("estado_producto", comment="Product state", enum=PRODUCT_STATES),
        i("id_categoria", True, "Category id"),
    ),
    comment="Products",
)

SUPPLIERS = Contract(
    "contract_suppliers",
    3,
    "proveedores",
    (
        Field("id_proveedor", "objectId", comment="Supplier document id"),
        obj(
            "nombre_proveedor",
            True,
            "Supplier contact's full name",
            s("primer_nombre", True, "First name"),
            s("apellido_paterno", True, "Father's surname"),
            s("apellido_materno", True, "Mother's surname"),
        ),
        obj(
            "contacto",
            True,
            "Contact data",
            phone_list("telefono", True),
            s("correo", True, "Email address", pattern=EMAIL_STRICT),
        ),
        obj_list(
            "direcciones",
            True,
            "Supplier addresses",
            Field("id_direcciones", "objectId", comment="Address document id"),
            s("pais", True, "Country"),
            s("estado", True, "State"),
            s("municipio", True, "Municipality"),
            s("localidad", True, "Locality"),
            s("calle", True, "Street and number"),
            s("codigo_postal", True, "Postal code"),
            s("descripcion_adicional", comment="Delivery notes"),
        ),
    ),
    comment="Suppliers with nested name and contact and an embedded address list",
)

REVIEWS = Contract(
    "contract_reviews",
    3,
    "resenas",
    (
        i("id_resena", comment="Review id"),
        s("fecha_resena", True, "Review date"),
        s("comentario", True, "Review text"),
        i("id_cliente", True, "Customer id"),
        i("id_producto", True, "Product id"),
    ),
    comment="Product reviews",
)

RETURN_TYPES = Contract(
    "contract_return_types",
    3,
    "tipos_devolucion",
    (i("id_tipo_devolucion", comment="Return type id"), s("descripcion", True, "Description")),
    unique="descripcion",
    comment="Kinds of return",
)

ALL = (
    V1_CUSTOMERS,
    V1_SUPPLIERS,
    V2_ORDERS,
    V2_PURCHASE_LINES,
    V2_CUSTOMERS,
    V2_CREDENTIALS,
    V2_SUPPLIERS,
    CATEGORIES,
    CUSTOMERS,
    PURCHASES,
    DISCOUNTS,
    RETURNS,
    CUSTOMER_ADDRESSES,
    SUPPLIER_ADDRESSES,
    MARGINS,
    ORDERS,
    PRODUCTS,
    SUPPLIERS,
    REVIEWS,
    RETURN_TYPES,
)

BY_COLLECTION = {(c.etapa, c.coleccion): c for c in ALL}
BY_NAME = {c.name: c for c in ALL}
