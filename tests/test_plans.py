"""Plan shape: no Python UDFs or cartesian products, and lookups pushed into the scan."""

import pytest

from vitrina.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["contract_customers", "export_customers", "embed_supplier_children", "orphan_references", "unique_key",
     "resolve_reference", "check_date_shape", "undeclared_fields"],
)
def test_no_python_or_cartesian(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_lookups_push_filters_into_parquet(spark, data_root):
    root = f"{data_root}/sf0.001"
    assert "EqualTo(id_proveedor,1)" in _plan(jobs.key_lookup(spark, root))
    assert "GreaterThanOrEqual(fecha_pedido" in _plan(jobs.date_range_lookup(spark, root))
    assert "EqualTo(estado," in _plan(jobs.compound_lookup(spark, root))


def test_clustered_write_files_hold_disjoint_sorted_ranges(spark, data_root, scratch_dir):
    from pyspark.sql import functions as F

    from vitrina.plans.lookups import clustered_orders

    out = clustered_orders(spark, f"{data_root}/odd", scratch_dir, num_files=4)
    per_file = out.withColumn("f", F.input_file_name()).groupBy("f").agg(
        F.min("fecha_pedido").alias("lo"), F.max("fecha_pedido").alias("hi"),
        F.count("fecha_pedido").alias("dated"), F.count("*").alias("n"),
    ).collect()
    dated = sorted((r.lo, r.hi) for r in per_file if r.dated > 0)
    assert all(a[1] < b[0] for a, b in zip(dated, dated[1:]))
    assert all(r.dated in (0, r.n) for r in per_file)
    assert out.count() == spark.read.parquet(f"{data_root}/odd/pedidos.parquet").count()
