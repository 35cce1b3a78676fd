"""Data-quality reports: where raw lines and summary rows go astray.

The summary keeps the retailer's long-standing rules (exact-text price-list
join, per-row sales on multi-price products, repeated freight).  These jobs
make each consequence visible instead of changing the rules.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellarmetrics.functions.casts import lenient_date, lenient_int, lenient_money, strip_spaces
from cellarmetrics.operators.summary import SALES_SUMMARY_SQL, purchase_summary
from cellarmetrics.operators.validation import sql_dec, sql_int


def unlisted_purchase_brands(purchases: DataFrame, price_list: DataFrame) -> DataFrame:
    """Valid purchase brand texts with no exactly equal price-list brand.

    Lines are counted per brand text first, so the membership test joins
    distinct brands, not lines.
    """
    valid = (purchases
             .where(lenient_int("VendorNumber").isNotNull() & lenient_int("Brand").isNotNull()
                    & (lenient_money("PurchasePrice") > 0))
             .groupBy(F.col("Brand").alias("BrandText"))
             .agg(F.count(F.lit(1)).alias("line_count"),
                  F.sum(lenient_money("Dollars")).alias("d")))
    listed = price_list.select(F.col("Brand").alias("BrandText")).distinct()
    return (valid.join(listed, "BrandText", "left_anti")
            .select("BrandText", F.col("line_count").cast("bigint"),
                    F.coalesce("d", F.lit(0)).cast("decimal(28,2)").alias("TotalPurchaseDollars")))


def duplicate_price_list_brands(price_list: DataFrame) -> DataFrame:
    """Brand texts listed more than once, with their number of distinct prices."""
    return (price_list.groupBy(F.col("Brand").alias("BrandText"))
            .agg(F.count(F.lit(1)).alias("list_rows"),
                 F.countDistinct("Price").alias("distinct_prices"))
            .where(F.col("list_rows") > 1)
            .select("BrandText", F.col("list_rows").cast("bigint"),
                    F.col("distinct_prices").cast("bigint")))


def orphan_sales(summary: DataFrame, sales_totals: DataFrame) -> DataFrame:
    """Sales (vendor, brand) pairs that match no summary row."""
    pairs = summary.select("VendorNumber", "Brand").distinct()
    return (sales_totals.join(pairs, ["VendorNumber", "Brand"], "left_anti")
            .select("VendorNumber", "Brand", "TotalSalesQuantity",
                    F.col("TotalSalesDollars").cast("decimal(28,2)")))


def multi_price_products(summary: DataFrame) -> DataFrame:
    """(vendor, brand) pairs with several summary rows; each row repeats the
    pair's sales, so ``counted_sales_dollars`` shows the overcount."""
    return (summary.groupBy("VendorNumber", "Brand")
            .agg(F.count(F.lit(1)).alias("summary_rows"),
                 F.countDistinct("PurchasePrice").alias("distinct_purchase_prices"),
                 F.max("TotalSalesDollars").alias("TotalSalesDollars"),
                 F.sum("TotalSalesDollars").alias("counted_sales_dollars"))
            .where(F.col("summary_rows") > 1)
            .select("VendorNumber", "Brand", F.col("summary_rows").cast("bigint"),
                    F.col("distinct_purchase_prices").cast("bigint"),
                    F.col("TotalSalesDollars").cast("decimal(18,2)"),
                    F.col("counted_sales_dollars").cast("decimal(28,2)")))


def vendor_name_variants(purchases: DataFrame) -> DataFrame:
    """Vendor numbers seen under more than one trimmed name, with line counts."""
    names = (purchases
             .select(lenient_int("VendorNumber").alias("VendorNumber"),
                     strip_spaces("VendorName").alias("VendorName"))
             .where(F.col("VendorNumber").isNotNull())
             .groupBy("VendorNumber", "VendorName")
             .agg(F.count(F.lit(1)).alias("line_count")))
    # After the aggregation a vendor has one row per name: the window is small.
    per_vendor = Window.partitionBy("VendorNumber")
    return (names.withColumn("names", F.count(F.lit(1)).over(per_vendor))
            .where(F.col("names") > 1)
            .select("VendorNumber", "VendorName", F.col("line_count").cast("bigint")))


def unsold_products(summary: DataFrame) -> DataFrame:
    """Summary rows bought but never sold, with the capital they hold."""
    return (summary.where(F.col("TotalSalesQuantity") == 0)
            .select("VendorNumber", "VendorName", "Brand", "Description", "PurchasePrice",
                    "TotalPurchaseQuantity", "TotalPurchaseDollars"))


def freight_overcount(summary: DataFrame) -> DataFrame:
    """Per vendor: its freight against the freight repeated on its rows."""
    return (summary.groupBy("VendorNumber")
            .agg(F.max("FreightCost").alias("FreightCost"),
                 F.count(F.lit(1)).alias("summary_rows"),
                 F.sum("FreightCost").alias("repeated_freight"))
            .select("VendorNumber", F.col("FreightCost").cast("decimal(18,2)"),
                    F.col("summary_rows").cast("bigint"),
                    F.col("repeated_freight").cast("decimal(28,2)")))


def _digest(columns: list[str]) -> Column:
    """The SHA-256 of a row.  Values carry their length and null has a mark of its
    own, so different rows never give the same bytes to digest."""
    texts = (F.col(c).cast("string") for c in columns)
    parts = (F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _count_equal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (line) to rows (line, n), each line once a batch."""
    for batch in batches:
        counted = pa.Table.from_batches([batch]).group_by("line").aggregate([([], "count_all")])
        yield from counted.select(["line", "count_all"]).rename_columns(["line", "n"]).to_batches()


def repeated_raw_lines(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: total rows, distinct rows (all columns but ``landed_at``)
    and the number of exact repeats.

    Lines are told apart by the SHA-256 of all their values, so every table is
    read once and 32 bytes of a line are shuffled instead of the line.  Equal
    lines are first combined batch by batch, so a line copied many times never
    becomes a large group, and no task keeps all lines that it has seen: most
    are distinct, and would fill its memory and then its disk.
    """
    parts = []
    for name, df in tables.items():
        lines = df.select(_digest([c for c in df.columns if c != "landed_at"]).alias("line"))
        parts.append(lines.mapInArrow(_count_equal, "line binary, n long").repartition("line").groupBy("line").agg(F.sum("n").alias("n"))
                     .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"))
                     .select(F.lit(name).alias("source_table"), "total_rows", "distinct_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("repeated_rows", F.col("total_rows") - F.col("distinct_rows"))


LATENESS_DATES = {
    "retail_sales": "SalesDate",
    "purchase_lines": "ReceivingDate",
    "vendor_invoices": "InvoiceDate",
}


def database_comparison(purchases: DataFrame, price_list: DataFrame,
                        collation: str = "UTF8_LCASE_RTRIM") -> DataFrame:
    """Per vendor, purchase summary rows and dollars with exact text comparison and as a
    database with this collation would give them.

    Brands that differ in case or trailing spaces then find their price-list row,
    which adds dollars, and names and descriptions that do fall together, which
    takes rows away.
    """
    def totals(rows: str, dollars: str, how: str | None) -> DataFrame:
        return (purchase_summary(purchases, price_list, how).groupBy("VendorNumber")
                .agg(F.count(F.lit(1)).alias(rows), F.sum("TotalPurchaseDollars").cast("decimal(28,2)").alias(dollars)))

    both = totals("ExactRows", "ExactDollars", None).join(
        totals("DatabaseRows", "DatabaseDollars", collation), "VendorNumber", "full")
    return both.na.fill(0).select("VendorNumber", "ExactRows", "ExactDollars", "DatabaseRows", "DatabaseDollars")


def late_line_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Days between a line's business date and its arrival (UTC calendar
    days), counted per table; lines with an unreadable date are left out."""
    parts = []
    for name, df in tables.items():
        business = lenient_date(LATENESS_DATES[name])
        # UTC calendar day of arrival from epoch microseconds, so the result
        # does not depend on the session time zone.
        landed_day = F.floor(F.unix_micros("landed_at") / F.lit(86_400_000_000))
        days = landed_day - F.unix_date(business)
        parts.append(df.select(F.lit(name).alias("source_table"), days.alias("days_late"))
                     .where(F.col("days_late").isNotNull()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (out.groupBy("source_table", "days_late").agg(F.count(F.lit(1)).alias("line_count"))
            .select("source_table", F.col("days_late").cast("int"),
                    F.col("line_count").cast("bigint")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

UNLISTED_PURCHASE_BRANDS_SQL = f"""
SELECT Brand AS BrandText, COUNT(*)::BIGINT AS line_count,
       COALESCE(SUM({sql_dec('Dollars')}), 0)::DECIMAL(28,2) AS TotalPurchaseDollars
FROM purchase_lines
WHERE {sql_int('VendorNumber')} IS NOT NULL AND {sql_int('Brand')} IS NOT NULL
  AND {sql_dec('PurchasePrice')} > 0
  AND Brand NOT IN (SELECT Brand FROM price_list)
GROUP BY Brand
"""

DUPLICATE_PRICE_LIST_BRANDS_SQL = """
SELECT Brand AS BrandText, COUNT(*)::BIGINT AS list_rows,
       COUNT(DISTINCT Price)::BIGINT AS distinct_prices
FROM price_list GROUP BY Brand HAVING COUNT(*) > 1
"""

ORPHAN_SALES_SQL = f"""
WITH s AS (SELECT * FROM final_summary), ss AS ({SALES_SUMMARY_SQL})
SELECT ss.VendorNumber, ss.Brand, ss.TotalSalesQuantity,
       ss.TotalSalesDollars::DECIMAL(28,2) AS TotalSalesDollars
FROM ss WHERE NOT EXISTS (
  SELECT 1 FROM s WHERE s.VendorNumber = ss.VendorNumber AND s.Brand = ss.Brand)
"""

MULTI_PRICE_PRODUCTS_SQL = f"""
WITH s AS (SELECT * FROM final_summary)
SELECT VendorNumber, Brand, COUNT(*)::BIGINT AS summary_rows,
       COUNT(DISTINCT PurchasePrice)::BIGINT AS distinct_purchase_prices,
       MAX(TotalSalesDollars)::DECIMAL(18,2) AS TotalSalesDollars,
       SUM(TotalSalesDollars)::DECIMAL(28,2) AS counted_sales_dollars
FROM s GROUP BY VendorNumber, Brand HAVING COUNT(*) > 1
"""

VENDOR_NAME_VARIANTS_SQL = f"""
WITH n AS (
  SELECT {sql_int('VendorNumber')} AS VendorNumber, trim(VendorName, ' ') AS VendorName,
         COUNT(*)::BIGINT AS line_count
  FROM purchase_lines WHERE {sql_int('VendorNumber')} IS NOT NULL GROUP BY 1, 2
)
SELECT VendorNumber, VendorName, line_count FROM n
WHERE VendorNumber IN (SELECT VendorNumber FROM n GROUP BY 1 HAVING COUNT(*) > 1)
"""

UNSOLD_PRODUCTS_SQL = f"""
WITH s AS (SELECT * FROM final_summary)
SELECT VendorNumber, VendorName, Brand, Description, PurchasePrice, TotalPurchaseQuantity,
       TotalPurchaseDollars
FROM s WHERE TotalSalesQuantity = 0
"""

FREIGHT_OVERCOUNT_SQL = f"""
WITH s AS (SELECT * FROM final_summary)
SELECT VendorNumber, MAX(FreightCost)::DECIMAL(18,2) AS FreightCost,
       COUNT(*)::BIGINT AS summary_rows, SUM(FreightCost)::DECIMAL(28,2) AS repeated_freight
FROM s GROUP BY VendorNumber
"""

REPEATED_RAW_LINES_SQL = """
SELECT 'purchase_lines' AS source_table, COUNT(*)::BIGINT AS total_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM purchase_lines))::BIGINT
         AS distinct_rows,
       (COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * EXCLUDE (landed_at)
                                            FROM purchase_lines)))::BIGINT AS repeated_rows
FROM purchase_lines
UNION ALL
SELECT 'retail_sales', COUNT(*),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM retail_sales)),
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM retail_sales))
FROM retail_sales
UNION ALL
SELECT 'vendor_invoices', COUNT(*),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM vendor_invoices)),
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM vendor_invoices))
FROM vendor_invoices
UNION ALL
SELECT 'price_list', COUNT(*),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM price_list)),
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM price_list))
FROM price_list
"""

_DATE_SQL = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
             "THEN TRY_CAST({c} AS DATE) END")

LATE_LINE_COUNTS_SQL = f"""
WITH l AS (
  SELECT 'retail_sales' AS source_table,
         CAST(timezone('UTC', landed_at) AS DATE) - {_DATE_SQL.format(c='SalesDate')} AS d
  FROM retail_sales
  UNION ALL
  SELECT 'purchase_lines',
         CAST(timezone('UTC', landed_at) AS DATE) - {_DATE_SQL.format(c='ReceivingDate')}
  FROM purchase_lines
  UNION ALL
  SELECT 'vendor_invoices',
         CAST(timezone('UTC', landed_at) AS DATE) - {_DATE_SQL.format(c='InvoiceDate')}
  FROM vendor_invoices
)
SELECT source_table, d::INTEGER AS days_late, COUNT(*)::BIGINT AS line_count
FROM l WHERE d IS NOT NULL GROUP BY 1, 2
"""
