"""Business reports over the vendor summary.

Every report starts from the profitable rows (``profitable_rows``): rows
with gross profit, margin and units sold all above zero.  Money is summed as
exact decimals and turned into doubles once at the end, so totals do not
depend on how rows are spread over partitions.  Rankings always break ties
by name so results are repeatable; top-k uses ``orderBy().limit()``, which
Spark runs as a distributed take-ordered (each partition keeps k rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellarmetrics.functions.numeric import dollar_label, round_half_even
from cellarmetrics.operators.quantiles import approx_quantiles, exact_quantiles
from cellarmetrics.operators.summary import NUMERIC_COLUMNS
from cellarmetrics.session import checkpoint_dir

TOP_N = 10
LOW_SALES_LIMIT = 10000
OTHER_VENDORS = "Other Vendors"
# Order-size labels by ordinal (tertiles of purchase quantity).
ORDER_SIZE_LABELS = ["Small", "Medium", "Large"]


def profitable_rows(summary: DataFrame) -> DataFrame:
    """Summary rows every report analyses: profit, margin and units sold > 0."""
    return summary.where((F.col("GrossProfit") > 0) & (F.col("ProfitMargin") > 0)
                         & (F.col("TotalSalesQuantity") > 0))


def as_doubles(df: DataFrame, columns=None) -> DataFrame:
    """Numeric summary columns cast to double (text columns untouched)."""
    cols = set(columns or NUMERIC_COLUMNS)
    return df.select(*[F.col(c).cast("double").alias(c) if c in cols else F.col(c)
                       for c in df.columns])


def _dsum(c: str) -> F.Column:
    """Exact decimal sum, returned as a double."""
    return F.sum(F.col(c)).cast("double")


def _dmean(c: str) -> F.Column:
    """Mean from the exact decimal sum: sum / count as doubles."""
    return F.sum(F.col(c)).cast("double") / F.count(F.col(c)).cast("double")


def brand_performance(clean: DataFrame) -> DataFrame:
    """Per description: total sales and the unweighted mean margin."""
    return (clean.groupBy("Description")
            .agg(_dsum("TotalSalesDollars").alias("TotalSalesDollars"),
                 _dmean("ProfitMargin").alias("ProfitMargin")))


def vendor_performance(clean: DataFrame) -> DataFrame:
    """Per vendor name: purchases, gross profit and sales."""
    return (clean.groupBy("VendorName")
            .agg(_dsum("TotalPurchaseDollars").alias("TotalPurchaseDollars"),
                 _dsum("GrossProfit").alias("GrossProfit"),
                 _dsum("TotalSalesDollars").alias("TotalSalesDollars")))


def scalar_row(df: DataFrame) -> F.Column:
    """A one-row DataFrame as a struct-valued scalar subquery.

    Spark evaluates the subquery once and inlines its value into the plan,
    so table-wide totals and thresholds reach every row without a join.
    """
    return df.select(F.struct(*df.columns)).scalar()


def purchase_contribution(clean: DataFrame) -> DataFrame:
    """Each vendor's percentage of all profitable purchase dollars.

    The total is a scalar subquery over all profitable rows; shares and sums
    are rounded to two places, halves to even.
    """
    vp = vendor_performance(clean)
    total = clean.agg(_dsum("TotalPurchaseDollars").alias("_total")).scalar()
    share = F.when(F.col("_total") == 0, F.lit(None).cast("double")).otherwise(
        F.col("TotalPurchaseDollars") / F.col("_total") * F.lit(100.0))
    return (vp.withColumn("_total", total)
            .select("VendorName",
                    round_half_even("TotalPurchaseDollars").alias("TotalPurchaseDollars"),
                    round_half_even("GrossProfit").alias("GrossProfit"),
                    round_half_even("TotalSalesDollars").alias("TotalSalesDollars"),
                    round_half_even(share).alias("PurchaseContribution")))


def _top_by_sales(clean: DataFrame, n: int = TOP_N) -> DataFrame:
    """The n vendor names with the largest summed sales (exact), ties by name,
    with their rank."""
    sales = (clean.groupBy("VendorName")
             .agg(F.sum("TotalSalesDollars").alias("_sales_exact")))
    top = sales.orderBy(F.desc("_sales_exact"), F.asc("VendorName")).limit(n)
    # The window runs over at most n rows.
    return top.withColumn("rank_no", F.row_number().over(
        Window.orderBy(F.desc("_sales_exact"), F.asc("VendorName"))).cast("int"))


def top_vendor_scorecard(clean: DataFrame, n: int = TOP_N) -> DataFrame:
    """Top sellers with their (rounded) sales, purchases, profit and share."""
    top = _top_by_sales(clean, n)
    shares = purchase_contribution(clean)
    # ``top`` holds at most n rows.
    return (F.broadcast(top).join(shares, "VendorName", "left")
            .select("rank_no", "VendorName", "TotalSalesDollars", "TotalPurchaseDollars",
                    "GrossProfit", "PurchaseContribution"))


def top_vendor_share(clean: DataFrame, n: int = TOP_N) -> DataFrame:
    """Share of profitable purchases held by the top sellers (sum of their
    rounded shares, rounded again)."""
    card = top_vendor_scorecard(clean, n)
    return card.agg(round_half_even(F.sum("PurchaseContribution")).alias("TopVendorShare"))


def _hundredths(c) -> F.Column:
    return F.rint(F.col(c) * F.lit(100.0)).cast("bigint")


def pareto_cumulative(clean: DataFrame, n: int = TOP_N) -> DataFrame:
    """Running total of the top sellers' purchase shares in sales order,
    summed exactly in hundredths."""
    card = top_vendor_scorecard(clean, n)
    running = F.sum(_hundredths("PurchaseContribution")).over(
        Window.orderBy("rank_no").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return card.select("rank_no", "VendorName", "PurchaseContribution",
                       (running.cast("double") / F.lit(100.0)).alias("CumulativeContribution"))


def _remainder(card: DataFrame) -> DataFrame:
    """100 minus the listed shares, exact in hundredths; one row."""
    return card.agg((F.lit(10000) - F.coalesce(F.sum(_hundredths("PurchaseContribution")),
                                                F.lit(0))).alias("_rest"))


def top_vendors_with_other(clean: DataFrame, n: int = TOP_N) -> DataFrame:
    """Top sellers' shares plus one 'Other Vendors' row when anything remains."""
    card = top_vendor_scorecard(clean, n)
    other = (_remainder(card).where(F.col("_rest") > 0)
             .select(F.lit(OTHER_VENDORS).alias("VendorName"),
                     (F.col("_rest").cast("double") / F.lit(100.0)).alias("PurchaseContribution")))
    return card.select("VendorName", "PurchaseContribution").unionByName(other)


def purchase_concentration_report(clean: DataFrame, n: int = TOP_N) -> DataFrame:
    """Scorecard with running share, plus the remainder row for all others."""
    card = pareto_cumulative(clean, n).select("rank_no", "VendorName", "CumulativeContribution")
    full = top_vendor_scorecard(clean, n).join(card, ["rank_no", "VendorName"])
    other = (_remainder(top_vendor_scorecard(clean, n)).where(F.col("_rest") > 0)
             .select(F.lit(n + 1).cast("int").alias("rank_no"),
                     F.lit(OTHER_VENDORS).alias("VendorName"),
                     F.lit(None).cast("double").alias("TotalSalesDollars"),
                     F.lit(None).cast("double").alias("TotalPurchaseDollars"),
                     F.lit(None).cast("double").alias("GrossProfit"),
                     (F.col("_rest").cast("double") / F.lit(100.0)).alias("PurchaseContribution"),
                     F.lit(100.0).alias("CumulativeContribution")))
    cols = ["rank_no", "VendorName", "TotalSalesDollars", "TotalPurchaseDollars", "GrossProfit",
            "PurchaseContribution", "CumulativeContribution"]
    return full.select(*cols).unionByName(other.select(*cols))


def dollar_formatted_report(clean: DataFrame, n: int = TOP_N) -> DataFrame:
    """The scorecard with money shown as short dollar labels."""
    card = top_vendor_scorecard(clean, n)
    return card.select("rank_no", "VendorName",
                       dollar_label("TotalSalesDollars").alias("TotalSalesDollars"),
                       dollar_label("TotalPurchaseDollars").alias("TotalPurchaseDollars"),
                       dollar_label("GrossProfit").alias("GrossProfit"),
                       "PurchaseContribution")


def _ranked_top(df: DataFrame, value: str, key: str, n: int, descending: bool = True) -> DataFrame:
    order = [F.desc(value) if descending else F.asc(value), F.asc(key)]
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank_no", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_vendors_by_sales(clean: DataFrame, n: int = TOP_N) -> DataFrame:
    top = _top_by_sales(clean, n)
    return top.select("rank_no", "VendorName",
                      F.col("_sales_exact").cast("double").alias("TotalSalesDollars"))


def top_brands_by_sales(clean: DataFrame, n: int = TOP_N) -> DataFrame:
    sales = clean.groupBy("Description").agg(F.sum("TotalSalesDollars").alias("_s"))
    top = _ranked_top(sales, "_s", "Description", n)
    return top.select("rank_no", "Description", F.col("_s").cast("double").alias("TotalSalesDollars"))


def top_categories(clean: DataFrame, n: int = TOP_N) -> DataFrame:
    """The n most frequent vendor names and descriptions, with row counts."""
    parts = []
    for column in ["VendorName", "Description"]:
        counts = clean.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("row_count"))
        top = _ranked_top(counts, "row_count", "value", n)
        parts.append(top.select(F.lit(column).alias("column_name"), "value",
                                F.col("row_count").cast("bigint"), "rank_no"))
    return parts[0].unionByName(parts[1])


def slow_moving_vendors(clean: DataFrame, n: int = TOP_N) -> DataFrame:
    """Vendors whose slow products (stored turnover < 1) turn over least."""
    slow = (clean.where(F.col("StockTurnover") < 1)
            .groupBy("VendorName").agg(_dmean("StockTurnover").alias("StockTurnover")))
    top = _ranked_top(slow, "StockTurnover", "VendorName", n, descending=False)
    return top.select("rank_no", "VendorName", "StockTurnover")


# Threshold name -> (series, probability).
THRESHOLDS = {
    "brand_sales_q15": ("brand_sales", 0.15),
    "brand_margin_q85": ("brand_margin", 0.85),
    "row_sales_q25": ("row_sales", 0.25),
    "row_sales_q75": ("row_sales", 0.75),
}


def _threshold_series(clean: DataFrame, names) -> DataFrame:
    """(series, value) rows of the series the thresholds are taken over."""
    bp = brand_performance(clean)
    parts = {
        "brand_sales": bp.select(F.lit("brand_sales").alias("series"),
                                 F.col("TotalSalesDollars").alias("value")),
        "brand_margin": bp.select(F.lit("brand_margin").alias("series"),
                                  F.col("ProfitMargin").alias("value")),
        "row_sales": clean.select(F.lit("row_sales").alias("series"),
                                  F.col("TotalSalesDollars").cast("double").alias("value")),
    }
    wanted = sorted({THRESHOLDS[n][0] for n in names})
    out = parts[wanted[0]]
    for w in wanted[1:]:
        out = out.unionByName(parts[w])
    return out


def thresholds(clean: DataFrame, names) -> DataFrame:
    """One row with the named thresholds, all from one grouped quantile job
    (NULL when a series is empty)."""
    q = exact_quantiles(_threshold_series(clean, names), "value",
                        {n: THRESHOLDS[n][1] for n in names}, by=["series"])
    return q.agg(*[F.max(F.when(F.col("series") == THRESHOLDS[n][0], F.col(n))).alias(n)
                   for n in names])


def brand_thresholds(clean: DataFrame) -> DataFrame:
    """One row: brand sales 15th and brand margin 85th percentiles (exact)."""
    return thresholds(clean, ["brand_sales_q15", "brand_margin_q85"])


def quantile_thresholds(clean: DataFrame) -> DataFrame:
    """The four thresholds the reports use (exact interpolated quantiles)."""
    return thresholds(clean, list(THRESHOLDS))


def approx_thresholds(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """The four thresholds from ``percentile_approx``, for very large
    summaries: each is a value whose rank is within about n / accuracy of
    the exact rank."""
    names = list(THRESHOLDS)
    q = approx_quantiles(_threshold_series(clean, names), "value",
                         {n: THRESHOLDS[n][1] for n in names}, by=["series"], accuracy=accuracy)
    return q.agg(*[F.max(F.when(F.col("series") == THRESHOLDS[n][0], F.col(n))).alias(n)
                   for n in names])


def opportunity_brands(clean: DataFrame) -> DataFrame:
    """Brands below the 15th sales percentile and above the 85th margin one."""
    bp = brand_performance(clean)
    return (bp.withColumn("_t", scalar_row(brand_thresholds(clean)))
            .where((F.col("TotalSalesDollars") < F.col("_t.brand_sales_q15"))
                   & (F.col("ProfitMargin") > F.col("_t.brand_margin_q85")))
            .select("Description", "TotalSalesDollars", "ProfitMargin"))


def low_sales_brands(clean: DataFrame, limit: float = LOW_SALES_LIMIT) -> DataFrame:
    return (brand_performance(clean).where(F.col("TotalSalesDollars") < F.lit(float(limit)))
            .select("Description", "TotalSalesDollars", "ProfitMargin"))


def promotion_candidates_report(clean: DataFrame, limit: float = LOW_SALES_LIMIT) -> DataFrame:
    """Low-selling brands, flagged when they are promotion candidates."""
    bp = brand_performance(clean)
    flag = ((F.col("TotalSalesDollars") < F.col("_t.brand_sales_q15"))
            & (F.col("ProfitMargin") > F.col("_t.brand_margin_q85")))
    return (bp.where(F.col("TotalSalesDollars") < F.lit(float(limit)))
            .withColumn("_t", scalar_row(brand_thresholds(clean)))
            .select("Description", "TotalSalesDollars", "ProfitMargin",
                    F.coalesce(flag, F.lit(False)).alias("is_candidate")))


# ---------------------------------------------------------------------------
# Order sizes, unit prices and unsold stock.

def order_size_edges(clean: DataFrame) -> DataFrame:
    """One row: min, tertiles and max of purchase quantity, and whether any
    two edges coincide."""
    q = exact_quantiles(clean, "TotalPurchaseQuantity",
                        {"e0": 0.0, "e1": 1.0 / 3.0, "e2": 2.0 / 3.0, "e3": 1.0})
    dup = ((F.col("e0") == F.col("e1")) | (F.col("e1") == F.col("e2"))
           | (F.col("e2") == F.col("e3")))
    return q.withColumn("duplicate_edges", F.coalesce(dup, F.lit(False)))


def checked_edges(clean: DataFrame) -> DataFrame:
    """One row of edges e0..e3 with a run-time check: coinciding edges fail
    the job.  Callers running several order-size reports can compute it once
    and pass it as ``edges``."""
    edges = order_size_edges(clean)
    return edges.withColumn("e1", F.when(~F.col("duplicate_edges"), F.col("e1")).otherwise(
        F.raise_error(F.lit("order size tertile edges are not unique")).cast("double"))) \
        .select("e0", "e1", "e2", "e3")


def _edges(clean: DataFrame, edges: DataFrame | None = None) -> F.Column:
    """The checked edges as a struct scalar (e0..e3)."""
    return scalar_row(edges if edges is not None else checked_edges(clean))


def _bucket(x: F.Column, edges: F.Column) -> F.Column:
    """Ordinal 1..3 of a quantity given the edges struct."""
    return (F.when(x.isNull(), F.lit(None))
            .when(x <= edges.getField("e1"), F.lit(1))
            .when(x <= edges.getField("e2"), F.lit(2))
            .otherwise(F.lit(3)))


def _label(ordinal: F.Column) -> F.Column:
    return F.element_at(F.array(*[F.lit(v) for v in ORDER_SIZE_LABELS]), ordinal)


def analysis_frame(summary: DataFrame, edges: DataFrame | None = None) -> DataFrame:
    """Profitable rows (as stored) plus unit price, order size and unsold value."""
    clean = profitable_rows(summary)
    qty = F.col("TotalPurchaseQuantity")
    unit = F.when(qty == 0, F.lit(None).cast("double")).otherwise(
        F.col("TotalPurchaseDollars").cast("double") / qty.cast("double"))
    unsold = ((qty - F.col("TotalSalesQuantity")).cast("decimal(20,0)")
              * F.col("PurchasePrice")).cast("decimal(38,2)")
    return (clean.withColumn("_e", _edges(clean, edges))
            .withColumn("UnitPurchasePrice", unit)
            .withColumn("OrderSize", _label(_bucket(qty.cast("double"), F.col("_e"))))
            .withColumn("UnsoldInventory", unsold)
            .drop("_e"))


def order_size_buckets(clean: DataFrame, edges: DataFrame | None = None) -> DataFrame:
    """Tertile buckets of purchase quantity with edges and row counts."""
    edges = edges if edges is not None else checked_edges(clean)
    counts = (clean.withColumn("_e", _edges(clean, edges))
              .select(_bucket(F.col("TotalPurchaseQuantity").cast("double"), F.col("_e")).alias("ordinal"))
              .groupBy("ordinal").agg(F.count(F.lit(1)).alias("row_count")))
    return _bucket_table(edges).join(counts, "ordinal", "left").select(
        "OrderSize", "ordinal", "lower_edge", "upper_edge",
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))


def _bucket_table(edges: DataFrame) -> DataFrame:
    """Three rows (label, ordinal, lower, upper) from the one-row edges."""
    return edges.select(F.explode(F.array(
        *[F.struct(F.lit(label).alias("OrderSize"), F.lit(i + 1).alias("ordinal"),
                   F.col(f"e{i}").alias("lower_edge"), F.col(f"e{i + 1}").alias("upper_edge"))
          for i, label in enumerate(ORDER_SIZE_LABELS)])).alias("b")).select("b.*")


def _with_unit_price(clean: DataFrame, edges: DataFrame | None = None) -> DataFrame:
    qty = F.col("TotalPurchaseQuantity")
    unit = F.when(qty == 0, F.lit(None).cast("double")).otherwise(
        F.col("TotalPurchaseDollars").cast("double") / qty.cast("double"))
    return (clean.withColumn("_e", _edges(clean, edges))
            .select(_bucket(qty.cast("double"), F.col("_e")).alias("ordinal"),
                    unit.alias("UnitPurchasePrice")))


def bulk_unit_price(clean: DataFrame, edges: DataFrame | None = None) -> DataFrame:
    """Mean unit purchase price per order size; empty buckets listed."""
    priced = _with_unit_price(clean, edges)
    means = priced.groupBy("ordinal").agg(F.avg("UnitPurchasePrice").alias("UnitPurchasePrice"))
    labels = clean.sparkSession.createDataFrame(
        [(label, i + 1) for i, label in enumerate(ORDER_SIZE_LABELS)], "OrderSize string, ordinal int")
    return (labels.join(means, "ordinal", "left").orderBy("ordinal")
            .select("OrderSize", "UnitPurchasePrice"))


def bulk_pricing_report(clean: DataFrame, edges: DataFrame | None = None) -> DataFrame:
    """Per order size: edges, rows, mean and median unit purchase price."""
    priced = _with_unit_price(clean, edges)
    stats = priced.groupBy("ordinal").agg(F.avg("UnitPurchasePrice").alias("mean_unit_price"))
    medians = exact_quantiles(priced, "UnitPurchasePrice", {"median_unit_price": 0.5},
                              by=["ordinal"]).drop("n")
    buckets = order_size_buckets(clean, edges)
    return (buckets.join(stats, "ordinal", "left").join(medians, "ordinal", "left")
            .select("OrderSize", "ordinal", "lower_edge", "upper_edge", "row_count",
                    "mean_unit_price", "median_unit_price"))


def _unsold(c: DataFrame) -> F.Column:
    return ((F.col("TotalPurchaseQuantity") - F.col("TotalSalesQuantity")).cast("decimal(20,0)")
            * F.col("PurchasePrice"))


def total_unsold_capital(clean: DataFrame) -> DataFrame:
    """Net capital in unsold stock over the profitable rows (exact)."""
    return clean.agg(F.coalesce(F.sum(_unsold(clean)), F.lit(0)).cast("decimal(38,2)")
                     .alias("TotalUnsoldCapital"))


def unsold_capital_by_vendor(clean: DataFrame, n: int = TOP_N) -> DataFrame:
    """The vendors with the most capital in unsold stock, with a dollar label."""
    per = clean.groupBy("VendorName").agg(F.sum(_unsold(clean)).cast("decimal(38,2)")
                                          .alias("UnsoldInventory"))
    top = _ranked_top(per, "UnsoldInventory", "VendorName", n)
    return top.select("rank_no", "VendorName", "UnsoldInventory",
                      dollar_label(F.col("UnsoldInventory").cast("double")).alias("UnsoldInventoryText"))


# ---------------------------------------------------------------------------
# Whole-summary ranking.

def purchase_order() -> list:
    """Purchase dollars descending, then the identifying columns ascending."""
    return [F.desc("TotalPurchaseDollars"), F.asc("VendorNumber"), F.asc("Brand"),
            F.asc("PurchasePrice"), F.asc("ActualPrice"), F.asc("VendorName"),
            F.asc("Description")]


def global_row_number(df: DataFrame, order, name: str = "rank_no") -> DataFrame:
    """1-based position of every row in a total order, without moving all
    rows into one partition.

    The rows are range-partitioned and sorted by Spark, tagged with their
    partition and position inside it, and checkpointed so both passes below
    see the same partitioning.  Partition sizes (one row per partition) give
    each partition its starting offset.
    """
    checkpoint_dir(df.sparkSession)
    tagged = (df.orderBy(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"),
                                       F.min("_mid").alias("_first"))
    # One row per partition: a small window.
    offsets = sizes.withColumn("_offset", F.sum("_size").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_size"))
    ranked = tagged.join(F.broadcast(offsets.select("_pid", "_offset", "_first")), "_pid")
    return ranked.withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1)
                             .cast("bigint")).drop("_pid", "_mid", "_offset", "_first")


def ranked_by_purchases(summary: DataFrame) -> DataFrame:
    """The whole summary with its position by purchase dollars (largest
    first, then the identifying columns ascending)."""
    return global_row_number(summary, purchase_order()).select(*summary.columns, "rank_no")


def summary_preview(summary: DataFrame, n: int = TOP_N) -> DataFrame:
    """The first n summary rows in purchase-dollar order."""
    top = summary.orderBy(*purchase_order()).limit(n)
    return top.withColumn("rank_no", F.row_number().over(Window.orderBy(*purchase_order()))
                          .cast("bigint"))
