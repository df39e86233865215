"""Declarative collection contracts.

A contract is plain data: the fields of a document, each with a type and optional rules.  It is
compiled into Spark ``Column`` expressions by ``vitrina.operators.validate``; nothing here touches
data.  Types are ``string``, ``int`` (a whole number within 32 bits), ``double`` and ``decimal``
(any number), ``date`` (an ISO-8601 date or date-time string), ``objectId`` (24 hex digits),
``object`` and ``array``.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Optional

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


@dataclass(frozen=True)
class Field:
    """One declared field.  ``items`` describes list elements; ``properties`` object members."""

    name: str
    type: str
    required: bool = False
    comment: str = ""
    pattern: Optional[str] = None
    enum: Optional[tuple] = None
    minimum: Optional[float] = None
    maximum: Optional[float] = None
    properties: tuple = ()
    items: Optional["Field"] = None
    min_items: Optional[int] = None
    max_items: Optional[int] = None
    unique_items: bool = False


@dataclass(frozen=True)
class Contract:
    """A collection's contract: its fields and at most one unique key (a dotted path)."""

    name: str
    etapa: int
    coleccion: str
    fields: tuple
    unique: Optional[str] = None
    comment: str = ""
    declared: tuple = field(default=(), compare=False)

    def field_at(self, path: str) -> Field:
        parts = path.split(".")
        fields = self.fields
        found = None
        for p in parts:
            found = next((f for f in fields if f.name == p), None)
            if found is None:
                raise KeyError(path)
            fields = found.properties
        return found


def _spark_type(f: Field) -> DataType:
    if f.type == "object":
        return StructType([_struct_field(p) for p in f.properties])
    if f.type == "array":
        element = _spark_type(f.items) if f.items is not None else StringType()
        return ArrayType(element, True)
    return {
        "string": StringType(),
        "int": IntegerType(),
        "double": DoubleType(),
        "decimal": DecimalType(38, 10),
        "date": TimestampType(),
        "objectId": StringType(),
    }[f.type]


def _struct_field(f: Field) -> StructField:
    meta = {"comment": f.comment} if f.comment else {}
    if f.required:
        meta["required"] = True
    return StructField(f.name, _spark_type(f), True, meta)


def spark_schema(contract: Contract) -> StructType:
    """The typed Spark schema of a contract's documents, with comments in field metadata.

    Every field is nullable: Parquet tables do not enforce NOT NULL, and finding missing fields
    is the validator's job.  ``required`` is recorded in the metadata instead.
    """
    return StructType([_struct_field(f) for f in contract.fields])
