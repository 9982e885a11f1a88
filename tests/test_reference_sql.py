"""Every job that has reference SQL returns the same rows as DuckDB over the same tables.

Run on the small table copy with nulls, repeated rows and repeated keys.
"""

import datetime as dt
import os

import duckdb
import pytest

from logdelta.plans import jobs, reference_sql
from logdelta.tables import INPUT_TABLES

from .conftest import sf_dir

STATEMENTS = reference_sql.all_statements()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module")
def duck():
    root = sf_dir("odd")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_reference_sql(spark, duck, name):
    os.environ.setdefault("TZ", "UTC")
    df = getattr(jobs, name)(spark, sf_dir("odd"))
    cols = df.columns
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)
    quoted = ", ".join(f'"{c}"' for c in cols)
    expected = sorted(
        (tuple(_norm(x) for x in r) for r in duck.sql(f"SELECT {quoted} FROM ({STATEMENTS[name]})").fetchall()), key=repr
    )
    assert got == expected
