"""Every query with a DuckDB statement of its result agrees with it, on the tables with nulls and repeats."""

import math

import duckdb
import pytest

from quillmark import jobs
from quillmark.operators import duckdb_sql as operator_sql
from quillmark.plans import duckdb_sql as plan_sql
from quillmark.sources import duckdb_sql as source_sql

SQL = {}
for module in (source_sql, operator_sql, plan_sql):
    for name in dir(module):
        if name.endswith("_SQL") and hasattr(jobs, name[:-4].lower()):
            SQL[name[:-4].lower()] = getattr(module, name)


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 7)
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x)) for x in row)


def _duck(folder):
    con = duckdb.connect()
    for table in ("text_files", "metric_records", "pending_metrics"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, request, folder, name):
    tables = request.getfixturevalue(folder)
    got = sorted((_norm(tuple(r)) for r in getattr(jobs, name)(spark, tables).collect()), key=_key)
    expected = sorted((_norm(tuple(r)) for r in _duck(tables).sql(SQL[name]).fetchall()), key=_key)
    assert len(got) == len(expected)
    assert got == expected
