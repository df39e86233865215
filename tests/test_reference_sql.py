"""Each query that plain SQL can state, compared with that SQL run on DuckDB over the same tables."""

import datetime as dt
from decimal import Decimal

import duckdb
import pytest

from vitrina.plans import jobs
from vitrina.plans.sql import reference_sql
from vitrina.sources.tables import DOCUMENT_BATCHES, RELATIONAL_TABLES

SQL = reference_sql()


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float):
        return Decimal(repr(v))
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    root = f"{data_root}/sf0.01"
    for name in (*RELATIONAL_TABLES, DOCUMENT_BATCHES):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, data_root, duck, name):
    df = getattr(jobs, name)(spark, f"{data_root}/sf0.01")
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    rel = duck.execute(SQL[name])
    expected = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)
    assert [d[0] for d in rel.description] == df.columns
    assert len(got) == len(expected)
    assert got == expected
