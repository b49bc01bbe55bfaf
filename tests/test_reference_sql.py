"""Each query with reference SQL in the library returns what the SQL returns.

The SQL sits beside the query's code as ``<NAME>_SQL`` and is run by DuckDB
over the same Parquet tables.  Both the small tables and the odd ones (nulls,
repeated rows, repeated keys, broken payloads) are checked.
"""

import inspect

import pytest

from comanda import jobs
from comanda.operators import (
    customers, demand, intake, intervals, lifecycle, messages, metrics, notices, orders, product_mix,
    sales_cube,
)
from comanda.plans import dashboard
from comanda.plans import intake as intake_plan
from comanda.sources import store
from comanda.streaming import monitors, pipeline

from helpers import data_dir, duck, rows_of, sql_rows

MODULES = [orders, metrics, intervals, product_mix, messages, lifecycle, intake, notices,
           customers, demand, sales_cube, dashboard, intake_plan, store, monitors, pipeline]
ORDERED = {"latest_orders", "order_board", "orders_by_interval", "current_order_board"}


def _with_sql():
    found = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        for module in MODULES:
            sql = getattr(module, name.upper() + "_SQL", None)
            if sql:
                found.append((name, sql))
                break
    return found


QUERIES = _with_sql()


def test_most_queries_have_reference_sql():
    assert len(QUERIES) >= 55


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", QUERIES, ids=[q[0] for q in QUERIES])
def test_query_matches_reference_sql(spark, folder, name, sql):
    tables_dir = data_dir(folder)
    df = getattr(jobs, name)(spark, tables_dir)
    got = rows_of(df)
    cols, want = sql_rows(duck(tables_dir), sql)
    assert df.columns == cols
    if name in ORDERED:
        assert got == want
    else:
        assert sorted(got, key=repr) == sorted(want, key=repr)
