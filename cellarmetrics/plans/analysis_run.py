"""Batch run of the whole vendor analysis.

Reads the stored summary (built once per set of inputs), writes every profile, report,
statistic and test as its own Parquet table in a fresh run folder, exports
the unfiltered summary as CSV, and publishes the run only when every write
succeeded.  The result lists what was written.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from cellarmetrics import session as sess
from cellarmetrics.operators import inference, profiling, reports
from cellarmetrics.plans import jobs
from cellarmetrics.sources.store import new_run_folder, publish, replace_table

log = logging.getLogger(__name__)


def analysis_outputs(summary: DataFrame, edges: DataFrame | None = None,
                     parallel_jobs: int = 4) -> dict[str, DataFrame]:
    """Every output of the analysis as a lazy DataFrame over ``summary``;
    ``edges`` are the order-size tertile edges if already computed."""
    clean = reports.profitable_rows(summary)
    prepare = {
        "describe_numeric": lambda: profiling.describe_numeric(summary),
        "numeric_histograms": lambda: profiling.numeric_histograms(summary, clean),
        "box_stats": lambda: profiling.numeric_box_stats(summary),
        "correlation_matrix": lambda: profiling.correlation_matrix(clean),
        "kernel_density": lambda: inference.density_curves(summary, clean),
        "top_categories": lambda: reports.top_categories(clean),
        "brand_performance": lambda: reports.brand_performance(clean),
        "quantile_thresholds": lambda: reports.quantile_thresholds(clean),
        "promotion_candidates_report": lambda: reports.promotion_candidates_report(clean),
        "top_vendors_by_sales": lambda: reports.top_vendors_by_sales(clean),
        "top_brands_by_sales": lambda: reports.top_brands_by_sales(clean),
        "dollar_formatted_report": lambda: reports.dollar_formatted_report(clean),
        "purchase_concentration_report": lambda: reports.purchase_concentration_report(clean),
        "bulk_pricing_report": lambda: reports.bulk_pricing_report(clean, edges),
        "box_stats_by_order_size": lambda: profiling.box_stats(
            reports.analysis_frame(summary, edges).selectExpr("OrderSize", "UnitPurchasePrice AS value"),
            by=["OrderSize"]),
        "slow_moving_vendors": lambda: reports.slow_moving_vendors(clean),
        "total_unsold_capital": lambda: reports.total_unsold_capital(clean),
        "unsold_capital_by_vendor": lambda: reports.unsold_capital_by_vendor(clean),
        "cohort_density_histogram": lambda: inference.cohort_density_histogram(clean),
        "cohort_margin_comparison": lambda: inference.cohort_margin_comparison(clean),
    }
    # Some outputs need jobs of their own, such as the sorts of quantiles, before they can be written.
    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        return dict(zip(prepare, pool.map(lambda output: output(), prepare.values())))


def run_analysis(spark: SparkSession, tables_dir: str, out_root: str,
                 parallel_jobs: int = 4) -> DataFrame:
    """Write every analysis output under a new run folder of ``out_root``."""
    summary = jobs.materialized_summary(spark, tables_dir)
    sess.checkpoint_dir(spark)
    edges = reports.checked_edges(reports.profitable_rows(summary)).checkpoint(eager=True)
    run = new_run_folder(out_root)

    def write(item):
        name, df = item
        stored = replace_table(df, f"{run}/{name}")
        n = stored.count()
        log.info("analysis output %s: %d rows", name, n)
        return name, f"{run}/{name}", n

    # The outputs are independent Spark jobs over the stored summary;
    # submitting them from a few threads lets the scheduler overlap them.
    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        written = list(pool.map(write, analysis_outputs(summary, edges, parallel_jobs).items()))
    exported = jobs.export_summary(summary, f"{run}/final_summary_csv")
    written.append(("final_summary_csv", f"{run}/final_summary_csv", exported.count()))
    publish(spark, out_root, run)
    return spark.createDataFrame(written, "output string, path string, row_count bigint")


def run_vendor_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_analysis(spark, tables_dir, f"{sess.work_dir(spark)}/vendor_analysis")
