"""Judging documents against a contract.

A contract compiles into one expression of type ``array<struct<path:string, rule:string>>``: the
sorted, distinct rule violations of a document.  Rules follow the store's conventions:

* a missing required field gives ``(path, "required")``; an explicit null is present but fails
  ``type``;
* a field of the wrong type gives ``(path, "type")`` and no further rules are checked beneath it;
* strings may carry ``pattern`` and ``enum``; numbers ``minimum`` and ``maximum``; lists
  ``minItems``, ``maxItems``, ``uniqueItems`` and per-element rules under ``path[i]``;
* undeclared fields pass;
* text that is not exactly one JSON object, or repeats a key, gives only ``("", "parse")``.

Validation is a projection: it needs no shuffle and runs inside the scan's stage.  Every field
path outside lists is extracted once into its own column (``prepare``), and its type tag once
more, so rule expressions refer to small columns instead of re-extracting nested values; this
keeps plans small even when many contracts are judged in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from vitrina.functions import variant as V
from vitrina.functions.patterns import matches
from vitrina.functions.shared import shared
from vitrina.operators.contract import Contract, Field

REASON_TYPE = StructType([StructField("path", StringType()), StructField("rule", StringType())])
REASONS_TYPE = ArrayType(REASON_TYPE, True)


def empty_reasons() -> Column:
    return shared("empty_reasons", lambda: F.array().cast(REASONS_TYPE))


def reason(path: Column, rule: str) -> Column:
    return F.struct(path.alias("path"), F.lit(rule).alias("rule"))


def _if(cond: Column, path: Column, rule: str) -> Column:
    return F.when(cond, F.array(reason(path, rule))).otherwise(empty_reasons())


def _json_path(parts: Sequence[str]) -> str:
    out = "$"
    for p in parts:
        out += "['" + p.replace("\\", "\\\\").replace("'", "\\'") + "']"
    return out


class _Columns:
    """Names of the extracted value and tag columns of one contract's static paths."""

    def __init__(self, contract: Contract, prefix: str):
        self.paths: list[tuple[str, ...]] = []
        self.prefix = prefix
        self._walk(contract.fields, ())

    def _walk(self, fields, base):
        for f in fields:
            path = (*base, f.name)
            self.paths.append(path)
            if f.type == "object":
                self._walk(f.properties, path)

    def value(self, path: tuple[str, ...]) -> str:
        return f"{self.prefix}v{self.paths.index(path)}"

    def tag(self, path: tuple[str, ...]) -> str:
        return f"{self.prefix}t{self.paths.index(path)}"


def _prefix(contract: Contract) -> str:
    return f"_{contract.etapa}_{contract.coleccion}_"


_COMPILED: dict = {}


def _compiled(kind: str, contract: Contract, doc_col: str, build):
    """Compiled rule expressions are plain column expressions by name, so they are built once
    per Spark context and reused by every query (building one takes thousands of JVM calls)."""
    from pyspark import SparkContext

    sc = SparkContext._active_spark_context
    key = (kind, contract, doc_col, id(sc))
    if key not in _COMPILED:
        _COMPILED[key] = build()
    return _COMPILED[key]


def _prepared_columns(c: Contract, doc_col: str, gated: bool):
    def build():
        cols = _Columns(c, _prefix(c))
        cond = (F.col("etapa") == c.etapa) & (F.col("coleccion") == c.coleccion) if gated else None
        values, tags = [], []
        for p in cols.paths:
            x = F.try_variant_get(F.col(doc_col), _json_path(p), "variant")
            if cond is not None:
                x = F.when(cond, x)
            values.append(x.alias(cols.value(p)))
            tags.append(F.schema_of_variant(F.col(cols.value(p))).alias(cols.tag(p)))
        return values, tags

    return _compiled(f"prepare-{gated}", c, doc_col, build)


def compile_contracts(contracts: Sequence[Contract], doc_col: str = "doc", gated: bool = False) -> None:
    """Build the rule and extraction expressions of ``contracts`` ahead of use, several at once.

    Building is bound by round trips to the JVM, not by Python work, so contracts built on a
    few threads at once finish several times sooner than one after another.
    """
    from concurrent.futures import ThreadPoolExecutor

    def build(c: Contract) -> None:
        _prepared_columns(c, doc_col, gated)
        reasons_expr(c, doc_col)

    if len(contracts) < 2:
        for c in contracts:
            build(c)
        return
    with ThreadPoolExecutor(max_workers=min(8, len(contracts))) as pool:
        list(pool.map(build, contracts))


def prepare(df: DataFrame, contracts: Sequence[Contract], doc_col: str = "doc", gated: bool = False) -> DataFrame:
    """Add the value and type-tag columns the contracts' rules read.

    With ``gated`` a contract's columns are computed only on rows of its collection (``etapa``
    and ``coleccion``) and are NULL elsewhere, so other collections pay nothing for them.
    """
    values, tags = [], []
    for c in contracts:
        v, t = _prepared_columns(c, doc_col, gated)
        values += v
        tags += t
    return df.select("*", *values).select("*", *tags)


def prepared_columns(contracts: Sequence[Contract]) -> list[str]:
    names = []
    for c in contracts:
        cols = _Columns(c, _prefix(c))
        for p in cols.paths:
            names += [cols.value(p), cols.tag(p)]
    return names


class _Val:
    """A value under test: the variant, its type tag, and how to reach its object members."""

    def __init__(self, x: Column, tag: Column, member=None):
        self.x = x
        self.tag = tag
        self._member = member

    def member(self, name: str) -> "_Val":
        if self._member is not None:
            return self._member(name)
        child = V.field(self.x, name)
        return _Val(child, V.type_tag(child))


def _static_val(cols: _Columns, path: tuple[str, ...]) -> _Val:
    return _Val(
        F.col(cols.value(path)),
        F.col(cols.tag(path)),
        member=lambda name: _static_val(cols, (*path, name)),
    )


def _value_rules(v: _Val, path: Column, f: Field) -> list[Column]:
    """Rules under a field known to be present and of its declared type."""
    out: list[Column] = []
    if f.pattern is not None:
        out.append(_if(~F.coalesce(matches(V.as_string(v.x), f.pattern), shared("false", lambda: F.lit(False))), path, "pattern"))
    if f.enum is not None:
        out.append(_if(~F.coalesce(V.as_string(v.x).isin(*f.enum), shared("false", lambda: F.lit(False))), path, "enum"))
    if f.minimum is not None:
        out.append(_if(V.as_double(v.x) < F.lit(float(f.minimum)), path, "minimum"))
    if f.maximum is not None:
        out.append(_if(V.as_double(v.x) > F.lit(float(f.maximum)), path, "maximum"))
    if f.type == "object":
        out.extend(_object_rules(v, path, f.properties))
    if f.type == "array":
        out.extend(_array_rules(v, path, f))
    return out


def _typed_value(v: _Val, path: Column, f: Field) -> list[Column]:
    """Type check and, when it passes, the nested rules, for a value that is present."""
    ok = V.has_type(v.x, f.type, v.tag)
    nested = _value_rules(v, path, f)
    parts = [_if(~ok, path, "type")]
    if nested:
        parts.append(F.when(ok, F.concat(*nested)).otherwise(empty_reasons()))
    return parts


def _child_path(base: Column | None, name: str) -> Column:
    if base is None:
        return F.lit(name)
    return F.concat(base, F.lit("." + name))


def _object_rules(obj: _Val, base: Column | None, fields: tuple) -> list[Column]:
    out: list[Column] = []
    for f in fields:
        v = obj.member(f.name)
        path = _child_path(base, f.name)
        absent = v.x.isNull()
        if f.required:
            out.append(_if(absent, path, "required"))
        out.append(F.when(~absent, F.concat(*_typed_value(v, path, f))).otherwise(empty_reasons()))
    return out


def _array_rules(v: _Val, path: Column, f: Field) -> list[Column]:
    arr = V.as_array(v.x)
    n = F.size(arr)
    out: list[Column] = []
    if f.min_items is not None:
        out.append(_if(n < f.min_items, path, "minItems"))
    if f.max_items is not None:
        out.append(_if(n > f.max_items, path, "maxItems"))
    if f.unique_items:
        as_text = F.transform(arr, lambda e: F.to_json(e))
        out.append(_if(F.size(F.array_distinct(as_text)) < n, path, "uniqueItems"))
    if f.items is not None:
        item = f.items

        def per_element(e: Column, i: Column) -> Column:
            p = F.concat(path, F.lit("["), i.cast("string"), F.lit("]"))
            return F.concat(*_typed_value(_Val(e, V.type_tag(e)), p, item))

        out.append(F.flatten(F.transform(arr, per_element)))
    return out


def reasons_expr(contract: Contract, doc_col: str = "doc") -> Column:
    """Sorted distinct violations, reading the columns ``prepare`` added for ``contract``."""
    return _compiled("reasons", contract, doc_col, lambda: _reasons_expr(contract, doc_col))


def _reasons_expr(contract: Contract, doc_col: str) -> Column:
    cols = _Columns(contract, _prefix(contract))
    root = _Val(F.col(doc_col), F.lit("OBJECT"), member=lambda name: _static_val(cols, (name,)))
    parts = _object_rules(root, None, contract.fields)
    found = F.sort_array(F.array_distinct(F.concat(*parts)))
    # A function with a lambda keeps the rules out of whole-stage code.  Spark then splits them into methods
    # short enough for the JVM to compile; as one long method they take almost twice as long.
    unparsed = F.transform(F.array(F.lit("")), lambda path: reason(path, "parse"))
    return F.when(F.col(doc_col).isNull(), unparsed).otherwise(found)


def key_expr(contract: Contract) -> Column:
    """The unique-key value of a document as text; NULL when the key field is absent.

    Whole numbers compare by value (``5`` and ``5.00`` are one key); strings exactly.
    """
    if contract.unique is None:
        return F.lit(None).cast("string")
    cols = _Columns(contract, _prefix(contract))
    x = F.col(cols.value(tuple(contract.unique.split("."))))
    f = contract.field_at(contract.unique)
    if f.type == "int":
        return F.try_variant_get(x, "$", "decimal(38,0)").cast("string")
    return F.to_json(x)


def judge(docs: DataFrame, contract: Contract, doc_col: str = "doc") -> DataFrame:
    """Add ``reasons`` (contract rules, uniqueness aside) and ``key`` to parsed documents."""
    prepared = prepare(docs, [contract], doc_col)
    return (
        prepared.withColumn("reasons", reasons_expr(contract, doc_col))
        .withColumn("key", key_expr(contract))
        .drop(*prepared_columns([contract]))
    )
