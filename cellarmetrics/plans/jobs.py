"""Runnable jobs: each takes a session and the folder holding the raw tables
(``<folder>/<table>.parquet``) and returns a DataFrame.

Jobs that analyse the summary read it as a stored table, written once per
set of input files (``materialized_summary``), so every report reads the
materialized summary instead of recomputing it from raw lines, and a lost
executor re-reads it instead of redoing the whole reduction.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession

from cellarmetrics import session as sess
from cellarmetrics.operators import inference, profiling, quality, reports
from cellarmetrics.operators import summary as summ
from cellarmetrics.operators import validation
from cellarmetrics.sources import csv_files, landing
from cellarmetrics.sources.raw_tables import (LANDED_FILES, PRICE_LIST, PURCHASE_LINES,
                                              RETAIL_SALES, VENDOR_INVOICES, RawTables, read_table)
from cellarmetrics.sources.store import current_folder, new_run_folder, publish, replace_table

log = logging.getLogger(__name__)

SUMMARY_TABLE = "final_summary"
SUMMARY_INPUTS = (PURCHASE_LINES, PRICE_LIST, RETAIL_SALES, VENDOR_INVOICES)
# Raise this when the summary's rules change, so that stored summaries are built anew.
SUMMARY_RULES = 1


def _raw(spark: SparkSession, tables_dir: str) -> RawTables:
    sess.apply_job_conf(spark)
    return RawTables.load(spark, tables_dir)


def build_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vendor summary as a lazy plan over the raw tables."""
    t = _raw(spark, tables_dir)
    return summ.vendor_summary(t.purchases, t.price_list, t.sales, t.invoices)


def input_fingerprint(spark: SparkSession, tables_dir: str, names=SUMMARY_INPUTS) -> str:
    """A digest of every input file (path, size, modification time) of the
    named tables and of the version of the summary's rules: it changes whenever
    any of them does."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    entries = [f"rules {SUMMARY_RULES}"]
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(f"{tables_dir.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        it = fs.listFiles(path, True)
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(entries)).encode("utf-8")).hexdigest()[:20]


def materialized_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vendor summary as a stored table, built once per set of inputs.

    Reports read the summary many times; like the stored ``final_summary``
    the analysis reads, it is written once (under the work root, next to the
    checkpoint data) and published, keyed by the input fingerprint, so a
    later job over unchanged inputs reads it and a changed input rebuilds it.
    Reading a stored table also cuts the lineage: a lost executor re-reads
    files instead of redoing the reduction of raw lines.
    """
    root = f"{sess.work_dir(spark)}/summary_store/{input_fingerprint(spark, tables_dir)}"
    folder = current_folder(spark, root)
    if folder is None:
        folder = new_run_folder(root)
        replace_table(build_summary(spark, tables_dir), f"{folder}/{SUMMARY_TABLE}")
        publish(spark, root, folder)
    return spark.read.parquet(f"{folder}/{SUMMARY_TABLE}")


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.profitable_rows(materialized_summary(spark, tables_dir))


# --- summary and its parts --------------------------------------------------

def store_summary(summary: DataFrame, root: str) -> DataFrame:
    """Store ``summary`` as the current ``final_summary`` under ``root``.

    The rows go to a fresh run folder that is published by replacing the
    pointer file only after the write succeeded, so a rerun replaces (never
    appends) and a stop mid-write leaves the previous summary current.
    """
    run = new_run_folder(root)
    stored = replace_table(summary, f"{run}/{SUMMARY_TABLE}")
    publish(summary.sparkSession, root, run)
    log.info("%s: wrote %d rows to %s", SUMMARY_TABLE, stored.count(), run)
    return stored


def vendor_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the summary, store it as the current ``final_summary`` and
    return the stored table."""
    return store_summary(build_summary(spark, tables_dir), f"{sess.work_dir(spark)}/{SUMMARY_TABLE}")


def vendor_freight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Freight charged per vendor number (cent-rounded per invoice, summed)."""
    f = summ.freight_summary(_raw(spark, tables_dir).invoices)
    return f.select("VendorNumber", f.FreightCost.cast("decimal(28,2)").alias("FreightCost"))


def purchase_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase totals per summary group, after the exact-text price-list join."""
    t = _raw(spark, tables_dir)
    return summ.purchase_summary(t.purchases, t.price_list)


def sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales totals per (vendor, brand) from the raw sales lines."""
    s = summ.sales_summary(_raw(spark, tables_dir).sales)
    return s.select("VendorNumber", "Brand", "TotalSalesQuantity",
                    *[s[c].cast("decimal(28,2)").alias(c)
                      for c in ("TotalSalesDollars", "TotalSalesPrice", "TotalExciseTax")])


# --- typed tables and validation ---------------------------------------------

def _store_typed(spark: SparkSession, name: str, typed: DataFrame, rejects: DataFrame) -> DataFrame:
    """Store a typed table and its quarantine and publish both together."""
    root = f"{sess.work_dir(spark)}/typed/{name}"
    run = new_run_folder(root)
    replace_table(rejects, f"{run}/{name}_quarantine")
    stored = replace_table(typed, f"{run}/{name}")
    publish(spark, root, run)
    return stored


def typed_purchase_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store typed purchase lines and their quarantine; return the typed table."""
    typed, rejects = validation.type_purchase_lines(_raw(spark, tables_dir).purchases)
    return _store_typed(spark, PURCHASE_LINES, typed, rejects)


def typed_retail_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store typed sales lines and their quarantine; return the typed table."""
    typed, rejects = validation.type_retail_sales(_raw(spark, tables_dir).sales)
    return _store_typed(spark, RETAIL_SALES, typed, rejects)


def typed_vendor_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store typed invoices and their quarantine; return the typed table."""
    typed, rejects = validation.type_vendor_invoices(_raw(spark, tables_dir).invoices)
    return _store_typed(spark, VENDOR_INVOICES, typed, rejects)


def typed_price_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every price-list row typed, keyed by its raw brand text."""
    return validation.type_price_list(_raw(spark, tables_dir).price_list)


def validation_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows the summary drops, counted per table and first failing rule."""
    t = _raw(spark, tables_dir)
    return validation.validation_rejects(t.purchases, t.price_list, t.sales, t.invoices)


# --- data quality ------------------------------------------------------------

def unlisted_purchase_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid purchase brand texts that no price-list row matches."""
    t = _raw(spark, tables_dir)
    return quality.unlisted_purchase_brands(t.purchases, t.price_list)


def duplicate_price_list_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand texts listed more than once in the price list."""
    return quality.duplicate_price_list_brands(_raw(spark, tables_dir).price_list)


def orphan_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales pairs that match no summary row and so are lost from it."""
    t = _raw(spark, tables_dir)
    return quality.orphan_sales(materialized_summary(spark, tables_dir), summ.sales_summary(t.sales))


def multi_price_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor-brand pairs with several summary rows, each repeating its sales."""
    return quality.multi_price_products(materialized_summary(spark, tables_dir))


def vendor_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor numbers seen under more than one trimmed name."""
    return quality.vendor_name_variants(_raw(spark, tables_dir).purchases)


def unsold_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary rows bought but never sold."""
    return quality.unsold_products(materialized_summary(spark, tables_dir))


def freight_overcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor: true freight against freight repeated on its summary rows."""
    return quality.freight_overcount(materialized_summary(spark, tables_dir))


def repeated_raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeats per raw table, ignoring arrival time."""
    t = _raw(spark, tables_dir)
    return quality.repeated_raw_lines({PURCHASE_LINES: t.purchases, RETAIL_SALES: t.sales,
                                       VENDOR_INVOICES: t.invoices, PRICE_LIST: t.price_list})


def late_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per table and number of days they landed after their business date."""
    t = _raw(spark, tables_dir)
    return quality.late_line_counts({RETAIL_SALES: t.sales, PURCHASE_LINES: t.purchases,
                                     VENDOR_INVOICES: t.invoices})


# --- summary views -----------------------------------------------------------

def profitable_summary_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary rows every report analyses (profit, margin, units sold > 0)."""
    return reports.profitable_rows(materialized_summary(spark, tables_dir))


def summary_by_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole summary with its rank by purchase dollars."""
    return reports.ranked_by_purchases(materialized_summary(spark, tables_dir))


def summary_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten summary rows by purchase dollars."""
    return reports.summary_preview(materialized_summary(spark, tables_dir))


# --- reports -----------------------------------------------------------------

def _on_profitable_rows(fn):
    """A job running ``fn`` over the profitable rows of the stored summary."""
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(_clean(spark, tables_dir))
    job.__doc__ = fn.__doc__
    job.__name__ = fn.__name__
    return job


def _with_edges(fn):
    """An order-size job: the tertile edges (one row, an exact-quantile job)
    are computed once and checkpointed, then shared by every step."""
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        clean = _clean(spark, tables_dir)
        sess.checkpoint_dir(spark)
        edges = reports.checked_edges(clean).checkpoint(eager=True)
        return fn(clean, edges)
    job.__doc__ = fn.__doc__
    job.__name__ = fn.__name__
    return job


brand_performance = _on_profitable_rows(reports.brand_performance)
vendor_performance = _on_profitable_rows(reports.vendor_performance)
purchase_contribution = _on_profitable_rows(reports.purchase_contribution)
top_vendor_share = _on_profitable_rows(reports.top_vendor_share)
quantile_thresholds = _on_profitable_rows(reports.quantile_thresholds)
opportunity_brands = _on_profitable_rows(reports.opportunity_brands)
low_sales_brands = _on_profitable_rows(reports.low_sales_brands)
promotion_candidates_report = _on_profitable_rows(reports.promotion_candidates_report)
top_categories = _on_profitable_rows(reports.top_categories)
top_vendors_by_sales = _on_profitable_rows(reports.top_vendors_by_sales)
top_brands_by_sales = _on_profitable_rows(reports.top_brands_by_sales)
top_vendor_scorecard = _on_profitable_rows(reports.top_vendor_scorecard)
pareto_cumulative = _on_profitable_rows(reports.pareto_cumulative)
top_vendors_with_other = _on_profitable_rows(reports.top_vendors_with_other)
purchase_concentration_report = _on_profitable_rows(reports.purchase_concentration_report)
dollar_formatted_report = _on_profitable_rows(reports.dollar_formatted_report)
slow_moving_vendors = _on_profitable_rows(reports.slow_moving_vendors)
order_size_buckets = _with_edges(reports.order_size_buckets)
bulk_unit_price = _with_edges(reports.bulk_unit_price)
bulk_pricing_report = _with_edges(reports.bulk_pricing_report)
total_unsold_capital = _on_profitable_rows(reports.total_unsold_capital)
unsold_capital_by_vendor = _on_profitable_rows(reports.unsold_capital_by_vendor)


def analysis_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profitable rows with unit price, order-size bucket and unsold value."""
    return reports.analysis_frame(materialized_summary(spark, tables_dir))


def approx_quantile_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four report thresholds from approximate quantiles."""
    return reports.approx_thresholds(_clean(spark, tables_dir))


# --- profiling and inference -------------------------------------------------

def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max of each numeric column."""
    return profiling.describe_numeric(materialized_summary(spark, tables_dir))


def approx_describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The column profile with approximate quartiles."""
    return profiling.describe_numeric(materialized_summary(spark, tables_dir), approximate=True)


def numeric_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirty-bin histograms of each numeric column, whole summary and profitable rows."""
    s = materialized_summary(spark, tables_dir)
    return profiling.numeric_histograms(s, reports.profitable_rows(s))


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of each numeric column."""
    return profiling.numeric_box_stats(materialized_summary(spark, tables_dir))


def box_stats_by_order_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box statistics of unit purchase price per order-size bucket."""
    summary = materialized_summary(spark, tables_dir)
    sess.checkpoint_dir(spark)
    edges = reports.checked_edges(reports.profitable_rows(summary)).checkpoint(eager=True)
    frame = reports.analysis_frame(summary, edges)
    # Box statistics read their input three times (quartiles, whiskers,
    # outliers); a reliable checkpoint keeps the bucketing from being redone.
    sess.checkpoint_dir(spark)
    long = frame.select("OrderSize", frame.UnitPurchasePrice.alias("value")).checkpoint(eager=True)
    return profiling.box_stats(long, by=["OrderSize"])


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric columns (profitable rows)."""
    return profiling.correlation_matrix(_clean(spark, tables_dir))


def kernel_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian density curves per numeric column and per cohort's margins."""
    s = materialized_summary(spark, tables_dir)
    return inference.density_curves(s, reports.profitable_rows(s))


sales_cohorts = _on_profitable_rows(inference.sales_cohorts)
cohort_density_histogram = _on_profitable_rows(inference.cohort_density_histogram)
margin_confidence_interval = _on_profitable_rows(inference.margin_confidence_interval)
welch_t_test = _on_profitable_rows(inference.welch_t_test)
cohort_margin_comparison = _on_profitable_rows(inference.cohort_margin_comparison)


def database_comparison_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each vendor's purchase totals change when text is compared as databases do."""
    t = _raw(spark, tables_dir)
    return quality.database_comparison(t.purchases, t.price_list)


# --- landing files -----------------------------------------------------------

def landing_files_direct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which landed file feeds each table when loading data/ and logs/ directly."""
    return landing.files_direct(read_table(spark, tables_dir, LANDED_FILES))


def landing_files_recursive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which landed file feeds each table when searching all of data/."""
    return landing.files_recursive(read_table(spark, tables_dir, LANDED_FILES))


def normalize_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names each landed file's header gives, with collisions flagged."""
    return landing.header_columns(read_table(spark, tables_dir, LANDED_FILES))


# --- export ------------------------------------------------------------------

def export_summary(summary: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Write the whole unfiltered summary as a CSV folder with a header and
    return it read back with the summary schema."""
    csv_files.write_csv(summary.select(*summ.SUMMARY_NAMES), path, single_file=single_file)
    stored = (summary.sparkSession.read.schema(summ.SUMMARY_DDL)
              .options(**csv_files.READ_OPTIONS).option("multiLine", "true").csv(path))
    # Summary text is never NULL, but the reader takes an empty field for one.
    return stored.fillna("", [name for name, kind in stored.dtypes if kind == "string"])


def export_summary_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the whole summary as a CSV folder and return it read back."""
    out = sess.fresh_run_dir(spark, "export") + "/final_summary_csv"
    return export_summary(materialized_summary(spark, tables_dir), out)


def export_in_order(summary: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Write the summary as CSV files that list it by purchase dollars, largest
    first, when read in order of file name; return it read back with each
    record's ``Position``.

    Every task writes one range of the order; one single file is sorted by one
    task, so ask for it only if a reader needs it.
    """
    order = [*reports.purchase_order(), "Volume", "TotalPurchaseQuantity", "GrossProfit"]
    rows = summary.select(*summ.SUMMARY_NAMES)
    csv_files.write_csv(rows.repartition(1).sortWithinPartitions(*order) if single_file else rows.orderBy(*order), path)
    stored = csv_files.read_in_order(summary.sparkSession, path, summ.SUMMARY_DDL)
    return stored.fillna("", [name for name, kind in stored.dtypes if kind == "string"])


def ordered_summary_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the summary in the order of purchase dollars and return it read back."""
    out = sess.fresh_run_dir(spark, "export") + "/ordered_summary_csv"
    return export_in_order(materialized_summary(spark, tables_dir), out)
