"""Every store job as a function of (spark, root), ``root`` holding the store's tables.

Jobs that write tables (loads, sinks, rewrites, catalog changes) put them in a fresh folder under
the session's warehouse directory and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.documents import document_column, format_date, format_money
from vitrina.plans import checks, contracts as C, customers, exports, loading, lookups, migration, relations, reports, versions
from vitrina.plans.validation import contract_verdicts
from vitrina.session import new_store_root
from vitrina.sources import collections as store
from vitrina.sources.json_documents import json_source as _json_source
from vitrina.sources.sink import json_sink_round_trip
from vitrina.sources.tables import DOCUMENT_BATCHES, read_table, table_scan as _table_scan
from vitrina.streaming.loader import run_stream_load, stream_documents, stream_load_result


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, DOCUMENT_BATCHES)


# ---- contracts -----------------------------------------------------------------------------

def contract_v1_customers(spark, root):
    return contract_verdicts(_docs(spark, root), C.V1_CUSTOMERS)


def contract_v1_suppliers(spark, root):
    return contract_verdicts(_docs(spark, root), C.V1_SUPPLIERS)


def contract_v2_orders(spark, root):
    return contract_verdicts(_docs(spark, root), C.V2_ORDERS)


def contract_v2_purchase_lines(spark, root):
    return contract_verdicts(_docs(spark, root), C.V2_PURCHASE_LINES)


def contract_v2_customers(spark, root):
    return contract_verdicts(_docs(spark, root), C.V2_CUSTOMERS)


def contract_v2_credentials(spark, root):
    return contract_verdicts(_docs(spark, root), C.V2_CREDENTIALS)


def contract_v2_suppliers(spark, root):
    return contract_verdicts(_docs(spark, root), C.V2_SUPPLIERS)


def contract_categories(spark, root):
    return contract_verdicts(_docs(spark, root), C.CATEGORIES)


def contract_customers(spark, root):
    return contract_verdicts(_docs(spark, root), C.CUSTOMERS)


def contract_purchases(spark, root):
    return contract_verdicts(_docs(spark, root), C.PURCHASES)


def contract_discounts(spark, root):
    return contract_verdicts(_docs(spark, root), C.DISCOUNTS)


def contract_returns(spark, root):
    return contract_verdicts(_docs(spark, root), C.RETURNS)


def contract_customer_addresses(spark, root):
    return contract_verdicts(_docs(spark, root), C.CUSTOMER_ADDRESSES)


def contract_supplier_addresses(spark, root):
    return contract_verdicts(_docs(spark, root), C.SUPPLIER_ADDRESSES)


def contract_margins(spark, root):
    return contract_verdicts(_docs(spark, root), C.MARGINS)


def contract_orders(spark, root):
    return contract_verdicts(_docs(spark, root), C.ORDERS)


def contract_products(spark, root):
    return contract_verdicts(_docs(spark, root), C.PRODUCTS)


def contract_suppliers(spark, root):
    return contract_verdicts(_docs(spark, root), C.SUPPLIERS)


def contract_reviews(spark, root):
    return contract_verdicts(_docs(spark, root), C.REVIEWS)


def contract_return_types(spark, root):
    return contract_verdicts(_docs(spark, root), C.RETURN_TYPES)


# ---- scans, sources and sinks ----------------------------------------------------------------

def table_scan(spark, root):
    return _table_scan(spark, root, "pedidos")


def json_source(spark, root):
    return _json_source(_docs(spark, root))


def json_sink(spark, root):
    """Products exported as JSON Lines to a folder and read back line by line."""
    path = new_store_root(spark, "json_sink")
    return json_sink_round_trip(exports.export_products(spark, root), "id_producto", path)


def row_to_json(spark, root):
    d = exports.export_discounts(spark, root)
    return d.select("id_descuento", document_column(d).alias("documento"))


def json_scalar_format(spark, root):
    c = read_table(spark, root, "compras")
    return c.select(
        "id_compra", format_date(F.col("fecha_compra")).alias("fecha_compra"),
        format_money(F.col("precio_compra")).alias("precio_compra"),
    )


def create_collection(spark, root):
    """Create one empty catalog table per collection present in the document batches and
    describe their columns with types and comments."""
    present = [
        (r["etapa"], r["coleccion"])
        for r in _docs(spark, root).select("etapa", "coleccion").distinct().collect()
    ]
    parts = []
    for etapa, coleccion in sorted(present):
        if (etapa, coleccion) not in C.BY_COLLECTION:
            continue
        contract = C.BY_COLLECTION[(etapa, coleccion)]
        name = f"v{etapa}_{coleccion}"
        desc = store.create_collection(spark, name, contract)
        parts.append(
            desc.where(~F.col("col_name").startswith("#") & (F.col("col_name") != ""))
            .select(F.lit(name).alias("tabla"), "col_name", "data_type", "comment")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def drop_collection(spark, root):
    """Create the version 3 customer collection, fill it with the documents that a load accepts, then
    drop it twice.  Reports the rows it held and whether it was there before and after each drop."""
    store_root = new_store_root(spark, "drop_collection")
    name = "v3_clientes_drop"
    store.create_collection(spark, name, C.CUSTOMERS)
    customers = _docs(spark, root).where((F.col("etapa") == 3) & (F.col("coleccion") == "clientes"))
    loading.load_batches(customers, store_root, [C.CUSTOMERS], ordered=False)
    store.fill_collection(spark, name, store_root, C.CUSTOMERS)
    n_loaded = spark.table(name).count()
    steps = [spark.catalog.tableExists(name)]
    for _ in range(2):
        store.drop_collection(spark, name)
        steps.append(spark.catalog.tableExists(name))
    return spark.createDataFrame(
        [(name, n_loaded, *steps)],
        "tabla string, documentos bigint, existia boolean, existe_tras_borrar boolean, existe_tras_repetir boolean",
    )


def typed_collections(spark, root):
    return loading.typed_collections(spark, root, new_store_root(spark, "typed_collections"))


def collection_scan(spark, root):
    return loading.collection_scan(spark, root, new_store_root(spark, "collection_scan"))


def document_id(spark, root):
    return relations.document_ids(spark, root)


# ---- loads -----------------------------------------------------------------------------------

def load_document_batches(spark, root):
    return loading.load_document_batches(spark, root, new_store_root(spark, "load_document_batches"))


def load_counts(spark, root, cut_off="2023-01-01"):
    """Documents by collection and status after two loads into one store: first the batches that
    arrived before ``cut_off``, then all."""
    store_root = new_store_root(spark, "load_counts")
    rows = _docs(spark, root)
    early = rows.groupBy("lote").agg(F.min("recibido").alias("first")).where(F.col("first") < F.lit(cut_off).cast("timestamp"))
    loading.load_batches(rows.join(early, "lote", "left_semi"), store_root)
    loading.load_batches(rows, store_root)
    return loading.load_counts(spark, store_root)


def stream_load_documents(spark, root):
    store_root = new_store_root(spark, "stream_load_documents")
    from vitrina.sources.tables import table_path

    run_stream_load(stream_documents(spark, table_path(root, DOCUMENT_BATCHES)), store_root)
    return stream_load_result(spark, store_root)


def insert_one_document(spark, root):
    return loading.insert_one_document(spark, root, new_store_root(spark, "insert_one_document"))


def insert_many_ordered(spark, root):
    return loading.insert_many_ordered(spark, root, new_store_root(spark, "insert_many_ordered"))


def insert_many_unordered(spark, root):
    return loading.insert_many_unordered(spark, root, new_store_root(spark, "insert_many_unordered"))


def validate_documents(spark, root):
    return loading.validate_documents(spark, root, new_store_root(spark, "validate_documents"))


def violation_summary(spark, root):
    return loading.violation_summary(spark, root)


def migrate_collections(spark, root):
    return migration.migrate(spark, root, new_store_root(spark, "migrate_collections"))


def export_and_validate_customers(spark, root):
    return migration.export_and_validate_customers(spark, root)


def clustered_write(spark, root):
    return lookups.clustered_orders(spark, root, new_store_root(spark, "clustered_write"))


def export_array_files(spark, root):
    return exports.export_array_files(spark, root, new_store_root(spark, "export_array_files"))


def merge_duplicate_customers(spark, root):
    return customers.merge_duplicate_customers(spark, root, new_store_root(spark, "merge_duplicate_customers"))


def pseudonymize_customers(spark, root, key="clave de prueba"):
    return customers.pseudonymize_customers(spark, root, key)


# Plain re-exports, so that every job is reachable from this module.
export_categories = exports.export_categories
export_customers = exports.export_customers
export_customer_addresses = exports.export_customer_addresses
export_purchases = exports.export_purchases
export_discounts = exports.export_discounts
export_orders = exports.export_orders
export_reviews = exports.export_reviews
export_returns = exports.export_returns
export_margins = exports.export_margins
export_return_types = exports.export_return_types
export_suppliers_embedded = exports.export_suppliers_embedded
export_suppliers_referenced = exports.export_suppliers_referenced
export_supplier_addresses = exports.export_supplier_addresses
export_products = exports.export_products
customer_summary = reports.customer_summary
monthly_balance = reports.monthly_balance
campaign_sales = reports.campaign_sales
returns_by_type = reports.returns_by_type
latest_documents = versions.latest_documents
upgrade_customer_documents = versions.upgrade_customer_documents
check_required = checks.check_required
check_type = checks.check_type
check_nested = checks.check_nested
check_items = checks.check_items
check_array_size = checks.check_array_size
check_unique_items = checks.check_unique_items
check_range = checks.check_range
check_enum = checks.check_enum
check_phone = checks.check_phone
check_email = checks.check_email
check_tax_id = checks.check_tax_id
check_company_name = checks.check_company_name
check_date_shape = checks.check_date_shape
undeclared_fields = checks.undeclared_fields
unique_key = checks.unique_key
project_rename = checks.project_rename
nest_paths = checks.nest_paths
json_array = checks.json_array_phones
inner_join = relations.inner_join
multi_join = relations.multi_join
resolve_reference = relations.resolve_reference
orphan_references = relations.orphan_references
embed_supplier_children = relations.embed_supplier_children
embed_line_discounts = relations.embed_line_discounts
embed_delivery_times = relations.embed_delivery_times
key_lookup = lookups.key_lookup
date_range_lookup = lookups.date_range_lookup
active_discounts_on_date = lookups.active_discounts_on_date
compound_lookup = lookups.compound_lookup
embedded_lookup = lookups.embedded_lookup


def array_value_lookup(spark, root):
    return lookups.array_value_lookup(spark, root, new_store_root(spark, "array_value_lookup"))


def suppliers_by_address_id(spark, root):
    return lookups.suppliers_by_address_id(spark, root, new_store_root(spark, "suppliers_by_address_id"))


def reviews_of_listed_products(spark, root):
    return lookups.reviews_of_listed_products(spark, root)
