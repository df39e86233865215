"""Tables laid out for lookups: what they return and what their plans skip."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from vitrina.operators.lookups import by_element, write_element_index, write_z_ordered
from vitrina.plans.loading import keys_met


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_elements_are_found_by_a_pushed_filter(spark, scratch_dir):
    rows = spark.createDataFrame([(1, ["b", "a", "b"]), (2, None), (3, []), (4, [None, "a"]), (5, ["c"])], "id int, own array<string>")
    write_element_index(rows, F.col("own"), ["id"], f"{scratch_dir}/index", num_files=2)
    for value, ids in (("a", [1, 4]), ("b", [1]), ("c", [5]), ("d", [])):
        assert sorted(r.id for r in by_element(spark, f"{scratch_dir}/index", value, ["id"]).collect()) == ids
    assert "EqualTo(valor,a)" in plan(by_element(spark, f"{scratch_dir}/index", "a", ["id"]))


def test_filters_on_either_column_skip_files(spark, scratch_dir):
    rng = random.Random(3)
    rows = [(rng.choice([None, *range(400)]), f"town {int(rng.random() ** 3 * 500):03}", i) for i in range(20_000)]
    write_z_ordered(spark.createDataFrame(rows, "a int, b string, i int"), "a", "b", f"{scratch_dir}/z", num_files=64)
    assert sorted(map(tuple, spark.read.parquet(f"{scratch_dir}/z").collect()), key=lambda r: r[2]) == rows
    files = [pq.ParquetFile(f).metadata.row_group(0) for f in spark.read.parquet(f"{scratch_dir}/z").inputFiles() for f in [f.removeprefix("file://")]]
    assert len(files) > 50
    for column, values in ((0, range(0, 400, 40)), (1, [f"town {i:03}" for i in range(0, 500, 50)])):
        stats = [f.column(column).statistics for f in files]
        read = [sum(s.has_min_max and s.min <= v <= s.max for s in stats) for v in values]
        assert sum(read) / len(read) < len(files) / 4


@pytest.mark.parametrize("empty", [True, False])
def test_z_order_of_rows_without_values(spark, scratch_dir, empty):
    rows = spark.createDataFrame([] if empty else [(None, None)], "a int, b date")
    write_z_ordered(rows, "a", "b", f"{scratch_dir}/{empty}")
    assert spark.read.schema("a int, b date").parquet(f"{scratch_dir}/{empty}").count() == 1 - empty


def test_a_load_does_not_shuffle_the_stored_keys(spark, scratch_dir):
    spark.range(5000).selectExpr("3 as etapa", "'clientes' as coleccion", "if(id = 7, null, string(id)) as key").write.parquet(f"{scratch_dir}/keys")
    stored = spark.read.parquet(f"{scratch_dir}/keys")
    new = spark.createDataFrame([("5", []), (None, []), ("none", []), ("9", [("a", "type")])], "key string, reasons array<struct<path:string,rule:string>>")
    judged = new.selectExpr("3 as etapa", "'clientes' as coleccion", "key", "reasons", "'correo' as unique_path")
    for most in (10, 2):
        met = keys_met(stored, judged, most)
        assert sorted((r.key for r in met.collect()), key=str) == ["5", None]
    first = plan(keys_met(stored, judged, 10))
    assert "BroadcastHashJoin" in first and "SortMergeJoin" not in first
