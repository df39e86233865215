"""Raw JSON document text to variants.

A document row carries raw text.  ``try_parse_json`` gives NULL for malformed text and for a key
repeated in any object, but it accepts trailing text after the first value (``{"a":1} {"b":2}``
parses as ``{"a":1}``).  ``single_object`` closes that gap on the JVM: with string literals
blanked out, the text must be one object whose closing brace is the last non-blank character and
whose brackets only return to depth zero at the very end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# A JSON string literal, written with possessive quantifiers so that long texts cannot
# exhaust the regex engine's stack.
_STRING_LITERAL = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_JSON_BLANK = r"[ \t\r\n]+"

# One object, with blank space around it, whose brackets are nested at most four deep.
_INSIDE = rf'[^"{{}}\[\]]++|{_STRING_LITERAL}'
_SHALLOW_OBJECT = rf"\A[ \t\r\n]*+\{{(?:{_INSIDE}|[{{\[](?:{_INSIDE}|[{{\[](?:{_INSIDE}|[{{\[](?:{_INSIDE})*+[}}\]])*+[}}\]])*+[}}\]])*+\}}[ \t\r\n]*+\z"

DOC_KEY = ["lote", "seq"]


def _bracket_fold(brackets: Column) -> Column:
    """Fold a bracket string into (depth at the end, times depth reached zero).

    The lambda reads only its own arguments, so the bracket string is computed once.
    """
    return F.aggregate(
        F.split(brackets, ""),
        F.struct(F.lit(0).alias("depth"), F.lit(0).alias("zeros")),
        lambda acc, ch: F.struct(
            (acc["depth"] + F.when(ch.isin("{", "["), 1).otherwise(-1)).alias("depth"),
            (
                acc["zeros"]
                + F.when(acc["depth"] + F.when(ch.isin("{", "["), 1).otherwise(-1) == 0, 1).otherwise(0)
            ).alias("zeros"),
        ),
    )


def _compact(text: Column) -> Column:
    """The text with string literals blanked to ``""`` and JSON blank space removed."""
    return F.regexp_replace(F.regexp_replace(text, _STRING_LITERAL, '""'), _JSON_BLANK, "")


def _brackets(compact: Column) -> Column:
    return F.regexp_replace(compact, r"[^\[\]{}]", "")


def _shape_ok(compact: Column, brackets: Column, fold: Column, parsed: Column) -> Column:
    """One object: it parses, starts and ends with braces, and its brackets return to depth
    zero exactly once, at the last one."""
    shape = (
        compact.startswith("{")
        & compact.endswith("}")
        & (F.length(brackets) > 0)
        & (fold["depth"] == 0)
        & (fold["zeros"] == 1)
    )
    return F.coalesce(parsed.isNotNull() & shape, F.lit(False))


def single_object(text: Column, parsed: Column) -> Column:
    """True when ``text`` is exactly one JSON object (blank space around it allowed)."""
    compact = _compact(text)
    brackets = _brackets(compact)
    return _shape_ok(compact, brackets, _bracket_fold(brackets), parsed)


def parse_documents(df: DataFrame, text_col: str = "documento") -> DataFrame:
    """Add ``doc`` (the variant, NULL unless the text is one well-formed object) and ``ok``.

    One pattern recognises objects of ordinary depth; only other texts have their brackets counted.
    Each step is its own projection (parse and match, blank, extract brackets, fold, verdict), so every
    expensive expression is evaluated once per row rather than once per reference.
    """
    text = F.col(text_col)
    staged = (
        df.select("*", F.try_parse_json(text).alias("_parsed"), text.rlike(_SHALLOW_OBJECT).alias("_shallow"))
        .select("*", F.when(~F.col("_shallow"), _compact(text)).alias("_compact"))
        .select("*", _brackets(F.col("_compact")).alias("_brackets"))
        .select("*", _bracket_fold(F.col("_brackets")).alias("_fold"))
        .select(
            *df.columns,
            "_parsed",
            F.when(F.col("_shallow"), F.col("_parsed").isNotNull())
            .otherwise(_shape_ok(F.col("_compact"), F.col("_brackets"), F.col("_fold"), F.col("_parsed")))
            .alias("ok"),
        )
    )
    return staged.select(*df.columns, "ok", F.when(F.col("ok"), F.col("_parsed")).alias("doc"))


def document_rows(df: DataFrame, etapa: int | None = None, coleccion: str | None = None) -> DataFrame:
    """Rows of a document batch table, optionally of one model version and collection.

    Rows repeated with the same (lote, seq) are copies of one delivery and count once.
    """
    if etapa is not None:
        df = df.where(F.col("etapa") == etapa)
    if coleccion is not None:
        df = df.where(F.col("coleccion") == coleccion)
    return df.dropDuplicates(DOC_KEY)


def json_source(df: DataFrame) -> DataFrame:
    """Tell well-formed single objects from the rest and list their top-level names in text order.

    ``json_object_keys`` reads the raw text, so names keep their order and escaped non-ASCII
    names come out decoded.
    """
    parsed = parse_documents(document_rows(df))
    return parsed.select(
        "lote",
        "seq",
        "coleccion",
        "ok",
        F.when(F.col("ok"), F.json_object_keys(F.col("documento"))).alias("keys"),
    )
