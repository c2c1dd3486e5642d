"""Every query with a reference SQL statement returns the same rows as DuckDB
running that statement, on the regular tables and on the odd ones (NULLs,
repeated rows, repeated keys, junk timestamps)."""

from __future__ import annotations

import importlib
import re

import pytest

from tests.compare import check_against_sql

MODULES = ("orders", "revenue", "satisfaction", "customers", "reports", "quality", "logistics")


def _pairs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"orderscope.plans.{m}")
        for name in sorted(dir(mod)):
            query = name.lower()[: -len("_SQL")]
            if name.endswith("_SQL") and hasattr(mod, query):
                out.append(pytest.param(getattr(mod, query), getattr(mod, name), id=query))
    return out


PAIRS = _pairs()


def states_order(sql: str) -> bool:
    """Whether a statement as a whole, not only a part of it, orders its rows."""
    return re.search(r"ORDER BY[^)]*$", sql) is not None


def test_every_module_has_reference_sql():
    assert len(PAIRS) >= 60
    assert sum(states_order(pair.values[1]) for pair in PAIRS) >= 14


@pytest.mark.parametrize("query,sql", PAIRS)
def test_matches_reference_sf001(spark, sf001, query, sql):
    check_against_sql(spark, query, sql, sf001, ordered=states_order(sql))


@pytest.mark.parametrize("query,sql", PAIRS)
def test_matches_reference_odd(spark, odd_dir, query, sql):
    check_against_sql(spark, query, sql, odd_dir, ordered=states_order(sql))
