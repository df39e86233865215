"""Type tests on variant values, without coercion.

A parsed JSON document is a ``VARIANT``.  ``try_variant_get(v, path, "variant")`` gives SQL NULL
when the path is absent and a variant null when the field holds an explicit ``null``, so the two
stay apart.  Types are read from ``schema_of_variant`` rather than from casts, because variant
casts coerce (``"7"`` casts to the int 7 and ``1.5`` to 1).

JSON numbers keep their textual form in a variant: ``1500.00`` becomes ``DECIMAL(4,0)`` (trailing
zeros dropped), ``1.5`` is ``DECIMAL(2,1)``, ``3000000000`` is ``BIGINT`` and ``1e2`` is ``DOUBLE``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrina.functions.shared import shared

_INTEGRAL = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_FLOATING = ("DOUBLE", "FLOAT")

# ISO-8601 calendar date, optionally followed by a time of day and a zone.
ISO_DATE_OR_DATETIME = (
    r"^\d{4}-\d{2}-\d{2}"
    r"([T ]\d{2}:\d{2}(:\d{2}([.,]\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$"
)
# An objectId written as text: 24 hexadecimal digits.
OBJECT_ID = r"^[0-9a-fA-F]{24}$"


def _false() -> Column:
    return shared("false", lambda: F.lit(False))


def field(v: Column, name: str) -> Column:
    """The variant value of object field ``name``; SQL NULL when absent."""
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return F.try_variant_get(v, f"$['{escaped}']", "variant")


def type_tag(x: Column) -> Column:
    """Spark's name for the variant's type: STRING, BIGINT, DECIMAL(p,s), OBJECT<...>, VOID, ..."""
    return F.schema_of_variant(x)


def is_null(x: Column) -> Column:
    return F.coalesce(F.is_variant_null(x), _false())


def is_string(x: Column, tag: Column | None = None) -> Column:
    t = type_tag(x) if tag is None else tag
    return F.coalesce(t == shared("STRING", lambda: F.lit("STRING")), _false())


def is_object(x: Column, tag: Column | None = None) -> Column:
    t = type_tag(x) if tag is None else tag
    return F.coalesce(t.startswith("OBJECT"), _false())


def is_array(x: Column, tag: Column | None = None) -> Column:
    t = type_tag(x) if tag is None else tag
    return F.coalesce(t.startswith("ARRAY"), _false())


def is_number(x: Column, tag: Column | None = None) -> Column:
    t = type_tag(x) if tag is None else tag
    return F.coalesce(t.isin(*_INTEGRAL, *_FLOATING) | t.startswith("DECIMAL"), _false())


def is_int32(x: Column, tag: Column | None = None) -> Column:
    """A whole number within 32 bits, whatever its JSON spelling (1500, 1500.00, 1.5e3)."""
    t = type_tag(x) if tag is None else tag
    whole = t.endswith(",0)")
    # Each part reads the value at most once; decimals of up to nine digits are in range unread.
    in_range = F.try_variant_get(x, "$", "int").isNotNull()
    exact = t.isin(*_INTEGRAL) | whole | (t.isin(*_FLOATING) & (F.try_variant_get(x, "$", "double") % 1 == 0))
    return F.coalesce((whole & (F.length(t) == len("DECIMAL(9,0)"))) | (exact & in_range), _false())


def as_string(x: Column) -> Column:
    """The text of a variant string (only meaningful where ``is_string`` holds)."""
    return F.try_variant_get(x, "$", "string")


def as_double(x: Column) -> Column:
    return F.try_variant_get(x, "$", "double")


def as_array(x: Column) -> Column:
    """``array<variant>`` of a variant list; elements that are JSON null stay variant nulls."""
    return F.try_variant_get(x, "$", "array<variant>")


def is_iso_date(x: Column, tag: Column | None = None) -> Column:
    """An ISO-8601 date or date-time string with a real calendar date."""
    s = as_string(x)
    shaped = s.rlike("(?d)" + ISO_DATE_OR_DATETIME)
    real = F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd").isNotNull()
    return F.coalesce(is_string(x, tag) & shaped & real, _false())


def is_object_id(x: Column, tag: Column | None = None) -> Column:
    return F.coalesce(is_string(x, tag) & as_string(x).rlike("(?d)" + OBJECT_ID), _false())


TYPE_TESTS = {
    "string": is_string,
    "int": is_int32,
    "double": is_number,
    "decimal": is_number,
    "date": is_iso_date,
    "objectId": is_object_id,
    "object": is_object,
    "array": is_array,
}


def has_type(x: Column, type_name: str, tag: Column | None = None) -> Column:
    """True when variant ``x`` is a value of the declared contract type; never NULL.

    ``tag`` is ``schema_of_variant(x)`` when the caller has it already.
    """
    try:
        test = TYPE_TESTS[type_name]
    except KeyError:
        raise ValueError(f"unknown contract type {type_name!r}") from None
    return test(x, tag)
