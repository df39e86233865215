"""Documents over time: the latest one sent for each id, and customers brought to the newest model."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.variant import field
from vitrina.operators.contract import Contract
from vitrina.plans import contracts as C
from vitrina.plans.validation import judged_documents, verdicts
from vitrina.session import reuse
from vitrina.sources.json_documents import DOC_KEY
from vitrina.sources.tables import DOCUMENT_BATCHES, read_table

#: Where the members of new objects come from: new name -> old path.
NAME_V1 = {"primer_nombre": "nombreCliente.primerNombre", "apellido_paterno": "nombreCliente.apellidoPaterno", "apellido_materno": "nombreCliente.apellidoMaterno"}
NAME_V2 = {"primer_nombre": "nombre", "apellido_paterno": "apellido_paterno", "apellido_materno": "apellido_materno"}
CONTACT = {"telefono": "telefono", "correo": "correo"}


def _text_id(contract: Contract) -> Column:
    """The id of a document: its collection's first declared field, whole numbers by value."""
    own = contract.fields[0]
    value = field(F.col("doc"), own.name)
    return F.try_variant_get(value, "$", "decimal(38,0)" if own.type == "int" else "string").cast("string")


def latest_documents(spark: SparkSession, root: str) -> DataFrame:
    """Of the valid version 3 documents with one id, the one that arrived last, and how many there are.

    Documents without an id stay, each by itself.  A taken unique key does not count as a fault here, as
    newer versions of a document repeat it.
    """
    contracts = [c for c in C.ALL if c.etapa == 3]
    valid = judged_documents(read_table(spark, root, DOCUMENT_BATCHES).where("etapa = 3"), contracts).where(F.size("reasons") == 0)
    by_collection = reduce(lambda found, c: found.when(F.col("coleccion") == c.coleccion, _text_id(c)), contracts, F.when(F.lit(False), F.lit(None).cast("string")))
    named = valid.select("coleccion", *DOC_KEY, "recibido", "documento", F.parse_json("documento").alias("doc")).withColumn("id", by_collection).drop("doc")
    alone = F.when(F.col("id").isNull(), F.struct(*DOC_KEY))
    last = named.groupBy("coleccion", "id", alone.alias("alone")).agg(
        F.max_by(F.struct(*DOC_KEY, "documento"), F.struct("recibido", *DOC_KEY)).alias("last"), F.count("*").alias("n_versiones"))
    return last.select("coleccion", "id", "last.*", "n_versiones")


def _object(members: Mapping[str, Column]) -> Column:
    """A map of the given values without those that are null."""
    entries = F.array(*(F.struct(F.lit(name).alias("key"), value.alias("value")) for name, value in members.items()))
    return F.map_from_entries(F.filter(entries, lambda e: e["value"].isNotNull()))


def _changed(obj: Column, gone: list[str], made: Mapping[str, Column]) -> Column:
    """The object ``obj`` without the fields in ``gone`` and with those in ``made``, which replace others of their name."""
    new = _object(made)
    rest = F.map_filter(F.try_variant_get(obj, "$", "map<string,variant>"), lambda k, _: ~k.isin(*gone) & ~F.array_contains(F.map_keys(new), k))
    return F.to_variant_object(F.map_concat(rest, new))


def _at(doc: Column, path: str) -> Column:
    return reduce(field, path.split("."), doc)


def upgraded_v1(doc: Column) -> Column:
    """A version 1 customer in the shape of version 3.  Fields that have no new place stay where they are."""
    old = field(doc, "nombreCliente")
    name = _changed(old, [p.split(".")[1] for p in NAME_V1.values()], {new: _at(doc, p) for new, p in NAME_V1.items()})
    contact = F.to_variant_object(_object({new: _at(doc, p) for new, p in CONTACT.items()}))
    return _changed(doc, ["nombreCliente", *CONTACT.values()], {"nombre_cliente": name, "contacto": contact})


def upgraded_v2(doc: Column, credentials: Column) -> Column:
    """A version 2 customer in the shape of version 3, with ``credentials`` (an object or null) inside."""
    name = F.to_variant_object(_object({new: _at(doc, p) for new, p in NAME_V2.items()}))
    contact = F.to_variant_object(_object({"telefono": F.to_variant_object(F.array(_at(doc, "telefono"))), "correo": _at(doc, "correo")}))
    return _changed(doc, [*NAME_V2.values(), *CONTACT.values()], {"nombre_cliente": name, "contacto": contact, "autenticaciones": credentials})


def upgrade_customer_documents(spark: SparkSession, root: str) -> DataFrame:
    """Accepted customers of versions 1 and 2 as version 3 documents, judged by that version's contract.

    Version 2 customers get the credentials that refer to them, of several the first.  Unique emails are
    judged over both versions together.
    """
    table = read_table(spark, root, DOCUMENT_BATCHES)
    old = (C.V1_CUSTOMERS, C.V2_CUSTOMERS, C.V2_CREDENTIALS)
    wanted = reduce(Column.__or__, ((F.col("etapa") == c.etapa) & (F.col("coleccion") == c.coleccion) for c in old))
    accepted = reuse(verdicts(table.where(wanted), old).where("status = 'accepted'").select("etapa", "coleccion", *DOC_KEY, "recibido", "documento"))
    parsed = accepted.withColumn("doc", F.parse_json("documento"))
    customer_id = F.try_variant_get("doc", "$.id_cliente", "int").alias("id_cliente")

    first = parsed.where("coleccion = 'autenticaciones'").groupBy(customer_id).agg(F.min(F.struct(*DOC_KEY, "documento")).alias("own"))
    sent = F.parse_json("own.documento")
    credentials = first.select("id_cliente", F.to_json(F.to_variant_object(_object({n: field(sent, n) for n in ("usuario", "contrasena")}))).alias("credentials"))
    customers = parsed.where("coleccion = 'clientes'").select("etapa", *DOC_KEY, "recibido", "doc", customer_id).join(credentials, "id_cliente", "left")
    new = F.when(F.col("etapa") == 1, upgraded_v1(F.col("doc"))).otherwise(upgraded_v2(F.col("doc"), F.parse_json("credentials")))
    upgraded = customers.select(
        *DOC_KEY, F.col("etapa").alias("origin"), F.lit(C.CUSTOMERS.etapa).alias("etapa"), F.lit(C.CUSTOMERS.coleccion).alias("coleccion"), "recibido", F.to_json(new).alias("documento"))
    judged = verdicts(reuse(upgraded), [C.CUSTOMERS])
    return judged.select(*DOC_KEY, F.col("origin").alias("etapa"), "documento", "status", "reasons")
