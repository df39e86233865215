"""A row-at-a-time judge of documents, written independently of the Spark rules.

It reads the same contract declarations but applies them with Python's json module and regular
expressions, one document at a time, to check the Spark validator on whole tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal

INT32 = (-(2**31), 2**31 - 1)
ISO = re.compile(
    r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}([.,]\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$", re.ASCII
)
HEX24 = re.compile(r"^[0-9a-fA-F]{24}$", re.ASCII)


class Invalid(Exception):
    pass


def _pairs(pairs):
    seen = set()
    for k, _ in pairs:
        if k in seen:
            raise Invalid("repeated key")
        seen.add(k)
    return dict(pairs)


def _no_constants(name):
    raise Invalid(name)


def parse(text):
    """The document as Python values, or None when it is not exactly one JSON object."""
    try:
        v = json.loads(text, object_pairs_hook=_pairs, parse_float=Decimal, parse_constant=_no_constants)
    except (ValueError, Invalid):
        return None
    return v if isinstance(v, dict) else None


def is_number(v):
    return isinstance(v, (int, Decimal)) and not isinstance(v, bool)


def is_int32(v):
    if not is_number(v):
        return False
    d = Decimal(v)
    return d == d.to_integral_value() and INT32[0] <= d <= INT32[1]


def is_date(v):
    if not isinstance(v, str) or not ISO.match(v):
        return False
    try:
        dt.date.fromisoformat(v[:10])
    except ValueError:
        return False
    return True


def has_type(v, t):
    if v is None:
        return False
    return {
        "string": lambda: isinstance(v, str),
        "int": lambda: is_int32(v),
        "double": lambda: is_number(v),
        "decimal": lambda: is_number(v),
        "date": lambda: is_date(v),
        "objectId": lambda: isinstance(v, str) and bool(HEX24.match(v)),
        "object": lambda: isinstance(v, dict),
        "array": lambda: isinstance(v, list),
    }[t]()


def canonical(v):
    if is_number(v):
        return ("n", Decimal(v).normalize())
    if isinstance(v, dict):
        return ("o", tuple(sorted((k, canonical(x)) for k, x in v.items())))
    if isinstance(v, list):
        return ("a", tuple(canonical(x) for x in v))
    return ("s", json.dumps(v))


def check_value(v, path, f, out):
    if not has_type(v, f.type):
        out.add((path, "type"))
        return
    if f.pattern is not None and not re.search(f.pattern, v, re.ASCII if "Ñ" not in f.pattern else 0):
        out.add((path, "pattern"))
    if f.enum is not None and v not in f.enum:
        out.add((path, "enum"))
    if f.minimum is not None and Decimal(v) < Decimal(f.minimum):
        out.add((path, "minimum"))
    if f.maximum is not None and Decimal(v) > Decimal(f.maximum):
        out.add((path, "maximum"))
    if f.type == "object":
        check_object(v, path + ".", f.properties, out)
    if f.type == "array":
        if f.min_items is not None and len(v) < f.min_items:
            out.add((path, "minItems"))
        if f.max_items is not None and len(v) > f.max_items:
            out.add((path, "maxItems"))
        if f.unique_items and len({canonical(x) for x in v}) < len(v):
            out.add((path, "uniqueItems"))
        if f.items is not None:
            for i, x in enumerate(v):
                check_value(x, f"{path}[{i}]", f.items, out)


def check_object(obj, prefix, fields, out):
    for f in fields:
        path = prefix + f.name
        if f.name not in obj:
            if f.required:
                out.add((path, "required"))
            continue
        check_value(obj[f.name], path, f, out)


def rule_reasons(text, contract):
    doc = parse(text)
    if doc is None:
        return [("", "parse")], None
    out = set()
    check_object(doc, "", contract.fields, out)
    return sorted(out), doc


def key_of(doc, contract):
    x = doc
    for p in contract.unique.split("."):
        if not isinstance(x, dict) or p not in x:
            return None
        x = x[p]
    if contract.field_at(contract.unique).type == "int":
        return ("n", Decimal(x).normalize())
    return ("s", x)


def judge_all(rows, contracts_by_collection):
    """rows: (lote, seq, etapa, coleccion, documento), distinct (lote, seq).  Returns
    {(lote, seq): (status, reasons)} with unique keys per collection in (lote, seq) order."""
    out = {}
    held = set()
    for lote, seq, etapa, coleccion, text in sorted(rows):
        c = contracts_by_collection[(etapa, coleccion)]
        reasons, doc = rule_reasons(text, c)
        if not reasons and c.unique is not None:
            k = (etapa, coleccion, key_of(doc, c))
            if k in held:
                reasons = [(c.unique, "unique")]
            else:
                held.add(k)
        out[(lote, seq)] = ("accepted" if not reasons else "rejected", reasons)
    return out
