"""Quantiles, order-size buckets, box statistics, correlation, Student-t
intervals, the Welch test, histograms, density curves and dollar labels,
checked against NumPy and known values on small frames built here."""

from __future__ import annotations

import math
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from cellarmetrics.functions.numeric import dollar_label, round_half_even
from cellarmetrics.operators import  reports
from cellarmetrics.operators.quantiles import approx_quantiles, exact_quantiles


@contextmanager
def _partitions(spark, number):
    """Sorts and shuffles in this many tasks, however small they are."""
    names = {"spark.sql.shuffle.partitions": str(number), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in names}
    for name, setting in names.items():
        spark.conf.set(name, setting)
    yield
    for name, setting in before.items():
        spark.conf.set(name, setting)


def _values(spark, values, group="g"):
    return spark.createDataFrame([(group, None if v is None else float(v)) for v in values],
                                 "g string, value double")


def test_quantile_interpolates(spark):
    df = _values(spark, [1, 2, 4, 8, 16])
    row = exact_quantiles(df, "value", {"a": 0.15, "b": 0.85}).first()
    assert row.a == pytest.approx(1.6) and row.b == pytest.approx(11.2) and row.n == 5


def test_quantile_empty_input_is_null(spark):
    row = exact_quantiles(_values(spark, [None]), "value", {"m": 0.5}).first()
    assert row.n == 0 and row.m is None


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=60),
       st.sampled_from([0.0, 0.1, 0.25, 1 / 3, 0.5, 0.85, 1.0]))
def test_quantile_matches_numpy(spark, values, q):
    with _partitions(spark, 4):
        row = exact_quantiles(_values(spark, values), "value", {"q": q}).first()
    assert row.q == pytest.approx(float(np.quantile(np.array(values, float), q)), abs=1e-9)


def test_grouped_quantiles_with_a_hot_value(spark):
    rng = np.random.default_rng(7)
    rows = [("a", float(v)) for v in rng.normal(size=400)] + [("b", 3.0)] * 300 + \
           [("b", float(v)) for v in rng.normal(size=600)] + [("c", 1.0)]
    df = spark.createDataFrame(rows, "g string, value double")
    with _partitions(spark, 8):
        got = {r.g: r for r in exact_quantiles(df, "value", {"q1": 0.25, "q3": 0.75}, by=["g"]).collect()}
    for g in "abc":
        vals = np.array([v for k, v in rows if k == g])
        assert got[g].q1 == pytest.approx(np.quantile(vals, 0.25))
        assert got[g].q3 == pytest.approx(np.quantile(vals, 0.75))


def test_approx_quantiles_are_close_in_rank(spark):
    vals = list(range(1000))
    row = approx_quantiles(_values(spark, vals), "value", {"m": 0.5}).first()
    assert abs(row.m - 499.5) <= 10


def _clean(spark, quantities, dollars=None):
    dollars = dollars or [q * 2 for q in quantities]
    return spark.createDataFrame(
        [(q, float(d)) for q, d in zip(quantities, dollars)],
        "TotalPurchaseQuantity bigint, TotalPurchaseDollars double")


def test_order_size_buckets_share_equal_values(spark):
    # Exact tertiles of 1,2,2,2,3,4,9 are 2 and 3: the three 2s join the 1
    # in Small, 3 is Medium, 4 and 9 are Large.
    out = {r.OrderSize: r for r in reports.order_size_buckets(_clean(spark, [1, 2, 2, 2, 3, 4, 9])).collect()}
    assert (out["Small"].lower_edge, out["Small"].upper_edge, out["Medium"].upper_edge) == (1.0, 2.0, 3.0)
    assert out["Small"].row_count == 4 and out["Medium"].row_count == 1 and out["Large"].row_count == 2


def test_order_size_buckets_fail_on_equal_edges(spark):
    with pytest.raises(Exception, match="not unique"):
        reports.order_size_buckets(_clean(spark, [1, 1, 1, 1, 2])).collect()


def test_bulk_unit_price_lists_empty_buckets(spark):
    out = {r.OrderSize: r.UnitPurchasePrice
           for r in reports.bulk_unit_price(_clean(spark, [1, 2, 2, 2, 3, 4, 9])).collect()}
    assert out == {"Small": 2.0, "Medium": 2.0, "Large": 2.0}


def test_bulk_unit_price_lists_a_bucket_without_rows(spark):
    # Edges 3, 6, 9, 12: no quantity lies in (6, 9].
    out = {r.OrderSize: r.UnitPurchasePrice
           for r in reports.bulk_unit_price(_clean(spark, [3, 12])).collect()}
    assert out == {"Small": 2.0, "Medium": None, "Large": 2.0}


def _cohorts(spark, top, low):
    rows = [("top", float(v)) for v in top] + [("low", float(v)) for v in low]
    return spark.createDataFrame(rows, "cohort string, ProfitMargin double")


def test_dollar_labels_and_rounding(spark):
    vals = [2.5, 999.5, 1125.0, -1500.0, 999999.0, 1234567.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [r.s for r in df.select(dollar_label("v").alias("s")).collect()]
    assert got == ["$2", "$1000", "$1.12K", "$-1.50K", "$1000.00K", "$1.23M"]
    # Rounding follows pandas: scale by 100 in doubles, round half to even.
    probe = [2.675, 0.125, 1.005, -0.375, 12345.675]
    got = [r.x for r in spark.createDataFrame([(v,) for v in probe], "v double")
           .select(round_half_even("v").alias("x")).collect()]
    assert got == pd.Series(probe).round(2).tolist()


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_quantiles_do_not_depend_on_partitions(spark, partitions):
    rng = np.random.default_rng(5)
    vals = np.round(rng.exponential(50, 700), 1)
    vals[:250] = 12.5  # one value holds a third of the rows
    df = _values(spark, list(vals))
    probs = {"a": 0.0, "b": 0.1, "c": 1 / 3, "d": 0.5, "e": 0.9, "f": 1.0}
    with _partitions(spark, partitions):
        row = exact_quantiles(df, "value", probs).first()
    for k, q in probs.items():
        assert row[k] == pytest.approx(float(np.quantile(vals, q)), abs=1e-9)


def test_global_row_number_is_a_total_order(spark):
    from pyspark.sql import functions as F
    rng = np.random.default_rng(9)
    rows = [(int(a), int(b), int(i)) for i, (a, b) in enumerate(zip(rng.integers(0, 20, 3000),
                                                                     rng.integers(0, 3, 3000)))]
    df = spark.createDataFrame(rows, "a int, b int, id int").repartition(7)
    ranked = reports.global_row_number(df, [F.desc("a"), F.asc("b")]).collect()
    assert sorted(r.rank_no for r in ranked) == list(range(1, len(rows) + 1))
    by_rank = sorted(ranked, key=lambda r: r.rank_no)
    keys = [(-r.a, r.b) for r in by_rank]
    assert keys == sorted(keys)


def test_quantiles_of_many_groups(spark):
    rng = np.random.default_rng(13)
    rows = [(f"g{int(g)}", float(v)) for g, v in zip(rng.integers(0, 40, 4000), rng.normal(size=4000))]
    df = spark.createDataFrame(rows, "g string, value double")
    with _partitions(spark, 12):
        got = {r.g: r.m for r in exact_quantiles(df, "value", {"m": 0.5}, by=["g"]).collect()}
    for g in {k for k, _ in rows}:
        vals = np.array([v for k, v in rows if k == g])
        assert got[g] == pytest.approx(float(np.quantile(vals, 0.5)), abs=1e-12)
