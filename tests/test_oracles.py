"""Each query with reference SQL gives the same rows as that SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest

from wardline.plans import cleaning, exports, load, quality, reports, warehouse
from wardline.plans.oracles import oracle_queries

MODULES = (cleaning, reports, quality, warehouse, load, exports)
ORACLES = oracle_queries()


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def normalise(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return float(value)
    return value


def rows_of(records):
    return sorted((tuple(normalise(v) for v in r) for r in records), key=repr)


@pytest.fixture(scope="module")
def duck(sf0001):
    con = duckdb.connect()
    for path in Path(sf0001).glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_reference_sql(spark, sf0001, duck, name):
    frame = job(name)(spark, sf0001)
    expected = duck.execute(ORACLES[name])
    expected_cols = [d[0] for d in expected.description]
    assert frame.columns == expected_cols
    assert rows_of(frame.collect()) == rows_of(expected.fetchall())
