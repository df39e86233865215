"""Loads against a sequential, document-by-document model of the same rules."""

import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.bruteforce import key_of, rule_reasons
from vitrina.plans import contracts as C
from vitrina.plans import loading
from vitrina.streaming.loader import run_stream_load, stream_documents, stream_load_result


def sequential_load(rows, order_key):
    """Batches in ``order_key`` order, documents in seq order, each stopped at its first failure."""
    batches = defaultdict(list)
    for r in rows:
        batches[r.lote].append(r)
    held, out = set(), {}
    for lote in sorted(batches, key=lambda b: order_key(batches[b])):
        stopped = False
        for d in sorted(batches[lote], key=lambda x: x.seq):
            c = C.BY_COLLECTION[(d.etapa, d.coleccion)]
            if stopped:
                out[(d.lote, d.seq)] = ("not_attempted", [])
                continue
            reasons, doc = rule_reasons(d.documento, c)
            if not reasons and c.unique is not None:
                k = (d.etapa, d.coleccion, key_of(doc, c))
                if k in held:
                    reasons = [(c.unique, "unique")]
                else:
                    held.add(k)
            if reasons:
                out[(d.lote, d.seq)] = ("rejected", reasons)
                stopped = True
            else:
                out[(d.lote, d.seq)] = ("accepted", [])
    return out


def _as_dict(df):
    return {(r.lote, r.seq): (r.status, [(x.path, x.rule) for x in r.reasons]) for r in df.collect()}


def _distinct_rows(spark, path):
    t = spark.read.parquet(path)
    return t, t.dropDuplicates(["lote", "seq"]).collect()


def test_ordered_load_matches_sequential_model(spark, data_root, scratch_dir):
    table, rows = _distinct_rows(spark, f"{data_root}/odd/documentos_json.parquet")
    got = _as_dict(loading.load_batches(table, scratch_dir))
    expected = sequential_load(rows, lambda b: (min(x.recibido for x in b), b[0].lote))
    assert got == expected
    statuses = {s for s, _ in got.values()}
    assert statuses == {"accepted", "rejected", "not_attempted"}


def test_insert_many_ordered_uses_batch_id_order(spark, data_root, scratch_dir):
    root = f"{data_root}/odd"
    _, rows = _distinct_rows(spark, f"{root}/documentos_json.parquet")
    rows = [r for r in rows if r.etapa == 3 and r.coleccion == "clientes"]
    got = _as_dict(loading.insert_many_ordered(spark, root, scratch_dir).withColumn("etapa", F.lit(3)))
    expected = sequential_load(rows, lambda b: b[0].lote)
    assert got == expected


def test_unordered_load_equals_contract_verdicts(spark, data_root, scratch_dir):
    from vitrina.plans.jobs import contract_supplier_addresses

    root = f"{data_root}/odd"
    got = _as_dict(loading.insert_many_unordered(spark, root, scratch_dir))
    assert got == _as_dict(contract_supplier_addresses(spark, root))


def test_stream_load_equals_batch_load(spark, data_root, scratch_dir):
    import os

    path = f"{data_root}/sf0.001/documentos_json.parquet"
    batch_root, stream_root = os.path.join(scratch_dir, "batch"), os.path.join(scratch_dir, "stream")
    batch = _as_dict(loading.load_batches(spark.read.parquet(path), batch_root))
    run_stream_load(stream_documents(spark, path), stream_root)
    assert _as_dict(stream_load_result(spark, stream_root)) == batch


def _batch(spark, lote, texts):
    rows = [(lote, i + 1, 3, "clientes", t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "lote bigint, seq int, etapa int, coleccion string, documento string").withColumn(
        "recibido", F.lit("2024-01-01").cast("timestamp"))


def test_counts_do_not_depend_on_where_loads_are_cut(spark, data_root):
    from vitrina.plans import jobs

    root = f"{data_root}/sf0.001"
    counts = [sorted(jobs.load_counts(spark, root, day).collect()) for day in ("2023-01-01", "1999-01-01")]
    assert counts[0] == counts[1]
    assert sum(r.n for r in counts[0]) == spark.read.parquet(f"{root}/documentos_json.parquet").select("lote", "seq").distinct().count()


def test_documents_of_unknown_collections_are_reported(spark, scratch_dir):
    # Two documents made up for this test, one of a collection without a contract.
    known = _batch(spark, 1, ['{"nombre_categoria": "Audio", "id_categoria": 1}']).withColumn("coleccion", F.lit("categorias"))
    unknown = _batch(spark, 2, ["{}", "{}"]).withColumn("coleccion", F.lit("facturas"))
    for ordered in (True, False):
        got = _as_dict(loading.load_batches(known.unionByName(unknown), f"{scratch_dir}/{ordered}", ordered=ordered))
        second = ("not_attempted", []) if ordered else ("rejected", [("", "contract")])
        assert got == {(1, 1): ("accepted", []), (2, 1): ("rejected", [("", "contract")]), (2, 2): second}


def test_dropping_a_collection_removes_what_was_loaded(spark, data_root):
    from vitrina.plans import jobs

    accepted = jobs.contract_customers(spark, f"{data_root}/sf0.01").where("status = 'accepted'").count()
    assert tuple(jobs.drop_collection(spark, f"{data_root}/sf0.01").first()) == ("v3_clientes_drop", accepted, True, False, False)
    assert not spark.catalog.tableExists("v3_clientes_drop") and accepted > 0
