"""Library jobs against their DuckDB reference SQL on the test tables."""

from __future__ import annotations

import pytest

from cellarmetrics.operators import quality
from cellarmetrics.plans import jobs
from tests.helpers import duck


def with_summary(spark, folder):
    """The raw tables and the summary built from them, which test_bruteforce checks by itself."""
    con = duck(folder)
    con.register("final_summary", jobs.vendor_summary(spark, folder).toArrow())
    return con


@pytest.fixture(scope="module")
def tables(spark, sf01):
    return with_summary(spark, sf01)


def test_lateness_ignores_session_time_zone(spark, sf01):
    from cellarmetrics.sources.raw_tables import RawTables
    t = RawTables.load(spark, sf01)
    frames = {"retail_sales": t.sales, "purchase_lines": t.purchases, "vendor_invoices": t.invoices}
    utc = sorted(quality.late_line_counts(frames).collect())
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        shifted = sorted(quality.late_line_counts(frames).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == utc
