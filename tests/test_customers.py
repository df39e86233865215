"""Duplicate and pseudonymous customers, and synchronised tables.  All persons are made up."""

import re

import pytest

from vitrina.functions.patterns import EMAIL_STRICT, PHONE, TAX_ID
from vitrina.operators.sync import apply_differences, differences, store_parts, stored_rows
from vitrina.plans import customers, jobs


def test_customers_are_linked_by_email_or_tax_id(spark, tmp_path):
    people = [(5, "a@x.mx ", None), (3, "A@X.MX", " r1"), (9, None, "R1"), (1, " ", "XAXX010101000"), (2, "", "xaxx010101000"), (4, "r1", None), (7, "á@x.mx", None)]
    spark.createDataFrame(people, "id_cliente bigint, correo string, rfc string").write.parquet(f"{tmp_path}/clientes.parquet")
    for name in customers.OWNED:
        spark.createDataFrame([("k", 9), ("l", None), ("m", 77), ("n", 3)], "own string, id_cliente bigint").write.parquet(f"{tmp_path}/{name}.parquet")
    found = {r.id_cliente: (r.id_principal, r.n_cuentas) for r in customers.merge_duplicate_customers(spark, str(tmp_path), f"{tmp_path}/merged").collect()}
    assert found == {5: (3, 3), 3: (3, 3), 9: (3, 3), 1: (1, 1), 2: (2, 1), 4: (4, 1), 7: (7, 1)}
    for name in customers.OWNED:
        merged = spark.read.parquet(f"{tmp_path}/merged/{name}.parquet")
        assert merged.columns == ["own", "id_cliente"] and dict(merged.collect()) == {"k": 3, "l": None, "m": 77, "n": 3}


def test_pseudonyms(spark, data_root):
    before = {r.id_cliente: r for r in spark.read.parquet(f"{data_root}/sf0.01/clientes.parquet").collect()}
    after = {r.id_cliente: r for r in jobs.pseudonymize_customers(spark, f"{data_root}/sf0.01").collect()}
    other = {r.id_cliente: r for r in jobs.pseudonymize_customers(spark, f"{data_root}/sf0.01", "another key").collect()}
    assert before.keys() == after.keys()
    for column in set(next(iter(before.values())).asDict()) - {"id_cliente"}:
        pairs = {(before[i][column], after[i][column]) for i in before}
        visible = {(a, b) for a, b in pairs if a and a.strip()}
        assert all(a == b for a, b in pairs - visible)
        assert len({a for a, _ in visible}) == len(visible) == len({b for _, b in visible})
        assert not any(a == b for a, b in visible) and all(other[i][column] != after[i][column] for i in before if (before[i][column], after[i][column]) in visible)
        if pattern := {"telefono": PHONE, "correo": EMAIL_STRICT, "rfc": TAX_ID}.get(column):
            fits = lambda x: bool(re.search(pattern, x, re.ASCII))
            assert all(fits(a) == fits(b) for a, b in visible) and {fits(a) for a, _ in visible} == {True, False}


@pytest.mark.parametrize("stopped", [False, True])
def test_a_stored_table_is_brought_up_to_date(spark, scratch_dir, stopped):
    old = spark.createDataFrame([(1, "a"), (2, None), (3, "c"), (4, "d")], "k int, v string")
    new = spark.createDataFrame([(1, "a"), (2, "b"), (4, None), (5, "e")], "k int, v string")
    path = f"{scratch_dir}/table"
    store_parts(old, "k", path, parts=3)
    stored = lambda: stored_rows(spark.read.parquet(path), "k")
    changes = differences(stored(), new, "k")
    assert {r.k: (r.cambio, r.fila and r.fila.v) for r in changes.collect()} == {2: ("replaced", "b"), 3: ("deleted", None), 4: ("replaced", None), 5: ("inserted", "e")}
    if stopped:  # only some parts were written before the stop
        apply_differences(spark.createDataFrame([(2,)], "k int"), new, "k", path, parts=3)
        changes = differences(stored(), new, "k")
    keys = spark.createDataFrame([(r.k,) for r in changes.collect()], "k int")
    apply_differences(keys, new, "k", path, parts=3)
    assert sorted(stored().collect()) == sorted(new.collect()) and differences(stored(), new, "k").isEmpty()
