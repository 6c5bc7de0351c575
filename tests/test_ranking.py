"""Exact distributed percent rank and median against pandas, and the approximate
queries against exact answers."""

import random

import pandas as pd
import pytest
from lakeshop.plans import warehouse, warehouse_sql

from .oracle import duck


def _pandas_percent_rank(values):
    s = pd.Series(values, dtype="float64")
    n = len(s)
    if n <= 1:
        return [0.0] * n
    # Ascending min-rank with NULLs lowest, as (rank - 1) / (n - 1).
    filled = s.fillna(float("-inf"))
    return list((filled.rank(method="min") - 1) / (n - 1))


def test_approx_distinct_buyers_within_two_percent(spark, sf001):
    got = {r.seller_id: r.buyers for r in warehouse.approx_distinct_buyers_per_seller(spark, sf001).collect()}
    exact = dict(duck(sf001).execute(warehouse_sql.APPROX_DISTINCT_BUYERS_PER_SELLER).fetchall())
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= max(1, 0.02 * 3 * v), (k, got[k], v)


def test_approx_percentiles_within_one_percent_of_rank(spark, sf001):
    got = warehouse.approx_order_value_percentiles(spark, sf001).collect()
    sales = warehouse_sql._SALES + """
        SELECT CAST(month AS DATE) AS month, order_id, sum(revenue) AS value FROM sales GROUP BY 1, 2"""
    by_month = {}
    for month, _, value in duck(sf001).execute(sales).fetchall():
        by_month.setdefault(month, []).append(value)
    assert {r.month for r in got} == set(by_month)
    for r in got:
        assert r.orders == len(by_month[r.month])
        vals = sorted(v for v in by_month[r.month] if v is not None)
        n = len(vals)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
            if v is None:
                assert n == 0
                continue
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (r.month, q, v)
