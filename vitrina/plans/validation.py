"""Judging document batches against the contract of each document's collection.

All collections are judged in one pass over the batch table: a ``CASE`` on (etapa, coleccion)
picks the contract's compiled rules, so the table is scanned once whatever the number of
contracts.  Unique keys are then checked among the documents that pass every other rule, in
(lote, seq) order, separately per collection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.operators.contract import Contract
from vitrina.operators.unique import first_per_key
from vitrina.operators.validate import (
    REASONS_TYPE,
    compile_contracts,
    key_expr,
    prepare,
    prepared_columns,
    reason,
    reasons_expr,
)
from vitrina.plans import contracts as C
from vitrina.session import reuse
from vitrina.sources.json_documents import DOC_KEY, parse_documents

STATUS_ACCEPTED = "accepted"
STATUS_REJECTED = "rejected"
STATUS_NOT_ATTEMPTED = "not_attempted"


def _dispatch(contracts: Sequence[Contract], build) -> Column:
    expr = None
    for c in contracts:
        cond = _is_collection(c)
        expr = F.when(cond, build(c)) if expr is None else expr.when(cond, build(c))
    return expr


def judge_rules(rows: DataFrame, contracts: Sequence[Contract] = C.ALL) -> DataFrame:
    """Judge document rows (not deduplicated) by their collection's contract.

    Adds ``ok`` (one well-formed object), ``reasons`` (all rules but uniqueness), ``key`` (the
    unique-key value, NULL when absent) and ``unique_path`` (NULL for collections without a
    unique key).  Documents of collections without a contract get ``("", "contract")``.
    """
    parsed = parse_documents(rows)
    gated = len(contracts) > 1
    compile_contracts(contracts, "doc", gated)
    prepared = prepare(parsed, contracts, "doc", gated=gated)
    unknown = F.array(reason(F.lit(""), "contract")).cast(REASONS_TYPE)
    reasons = _dispatch(contracts, lambda c: reasons_expr(c)).otherwise(unknown)
    key = _dispatch(contracts, key_expr)
    unique_path = _dispatch(contracts, lambda c: F.lit(c.unique).cast("string"))
    return prepared.select(
        *rows.columns,
        "ok",
        reasons.alias("reasons"),
        key.alias("key"),
        unique_path.alias("unique_path"),
    )


def judged_documents(table: DataFrame, contracts: Sequence[Contract] = C.ALL) -> DataFrame:
    """Distinct documents with their rule verdicts, those of unknown collections included.

    Rows are judged before repeated (lote, seq) copies are dropped: copies are identical, so
    the verdict is the same, and the deduplicating aggregate keeps later filters on verdicts
    from being pushed back into the rule expressions.
    """
    return judge_rules(table, contracts).dropDuplicates(DOC_KEY)


def _is_collection(c: Contract) -> Column:
    return (F.col("etapa") == c.etapa) & (F.col("coleccion") == c.coleccion)


def apply_unique(judged: DataFrame, order_cols: Sequence[str] = DOC_KEY) -> DataFrame:
    """Add ``(unique_path, "unique")`` to valid documents whose key an earlier valid document of
    the same collection already holds, and set ``status``."""
    valid = (F.size("reasons") == 0) & F.col("unique_path").isNotNull()
    candidates = judged.where(valid).select("etapa", "coleccion", "key", *DOC_KEY)
    first = first_per_key(candidates, ["etapa", "coleccion", "key"], order_cols, DOC_KEY, "_first")
    repeats = first.where(~F.col("_first")).select(*DOC_KEY).withColumn("_repeat", F.lit(True))
    out = judged.join(repeats, DOC_KEY, "left")
    unique_reason = F.array(reason(F.col("unique_path"), "unique"))
    reasons = F.when(F.col("_repeat"), unique_reason.cast(REASONS_TYPE)).otherwise(F.col("reasons"))
    return (
        out.withColumn("reasons", reasons)
        .withColumn("status", status_of(F.col("reasons")))
        .drop("_repeat")
    )


def status_of(reasons: Column) -> Column:
    return F.when(F.size(reasons) == 0, F.lit(STATUS_ACCEPTED)).otherwise(F.lit(STATUS_REJECTED))


def verdicts(table: DataFrame, contracts: Sequence[Contract] = C.ALL) -> DataFrame:
    """Every distinct document judged by its collection's contract, unique keys included.

    Columns: lote, seq, etapa, coleccion, documento, recibido, ok, reasons, key, unique_path,
    status.
    """
    return apply_unique(reuse(judged_documents(table, contracts)))


def contract_verdicts(table: DataFrame, contract: Contract) -> DataFrame:
    """``lote, seq, status, reasons`` for one collection's documents."""
    return verdicts(table.where(_is_collection(contract)), [contract]).select("lote", "seq", "status", "reasons")
