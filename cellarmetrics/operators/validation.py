"""Typing and validation of the raw tables.

Each raw line is read leniently (``functions.casts``).  A line the summary
cannot use is not silently lost: it is set aside with the first rule it
fails, so the quarantine explains every dropped row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarmetrics.functions.casts import lenient_date, lenient_int, lenient_money, strip_spaces

VENDOR_NOT_INTEGER = "vendor_not_integer"
BRAND_NOT_INTEGER = "brand_not_integer"
PRICE_NOT_POSITIVE = "price_not_positive"
BRAND_NOT_LISTED = "brand_not_listed"


def purchase_reject_reason():
    """First failing purchase-line rule (vendor, brand, price), or NULL."""
    vendor = lenient_int("VendorNumber")
    brand = lenient_int("Brand")
    price = lenient_money("PurchasePrice")
    return (F.when(vendor.isNull(), F.lit(VENDOR_NOT_INTEGER))
            .when(brand.isNull(), F.lit(BRAND_NOT_INTEGER))
            .when(price.isNull() | (price <= 0), F.lit(PRICE_NOT_POSITIVE)))


def _sales_reason():
    return (F.when(lenient_int("VendorNo").isNull(), F.lit(VENDOR_NOT_INTEGER))
            .when(lenient_int("Brand").isNull(), F.lit(BRAND_NOT_INTEGER)))


def _invoice_reason():
    return F.when(lenient_int("VendorNumber").isNull(), F.lit(VENDOR_NOT_INTEGER))


def _split(raw: DataFrame, reason, typed_cols: list) -> tuple[DataFrame, DataFrame]:
    tagged = raw.withColumn("reason", reason)
    typed = tagged.where(F.col("reason").isNull()).select(*typed_cols)
    rejects = tagged.where(F.col("reason").isNotNull())
    return typed, rejects


def type_purchase_lines(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed purchase lines and the quarantined rest (raw columns + reason).

    Kept lines have an integer vendor and brand and a unit cost above 0 after
    rounding to cents; repeats are kept.
    """
    cols = [
        lenient_int("VendorNumber").alias("VendorNumber"),
        strip_spaces("VendorName").alias("VendorName"),
        lenient_int("Brand").alias("Brand"),
        F.col("Brand").alias("BrandText"),
        F.col("Description"),
        lenient_money("PurchasePrice").alias("PurchasePrice"),
        lenient_int("Quantity").alias("Quantity"),
        lenient_money("Dollars").alias("Dollars"),
        lenient_int("PONumber").alias("PONumber"),
        F.col("landed_at"),
    ]
    return _split(purchases, purchase_reject_reason(), cols)


def type_retail_sales(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed sales lines (integer vendor and brand) and the quarantined rest."""
    cols = [
        lenient_int("VendorNo").alias("VendorNumber"),
        lenient_int("Brand").alias("Brand"),
        lenient_int("SalesQuantity").alias("SalesQuantity"),
        lenient_money("SalesDollars").alias("SalesDollars"),
        lenient_money("SalesPrice").alias("SalesPrice"),
        lenient_money("ExciseTax").alias("ExciseTax"),
        lenient_date("SalesDate").alias("SalesDate"),
        F.col("landed_at"),
    ]
    return _split(sales, _sales_reason(), cols)


def type_vendor_invoices(invoices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed invoices (integer vendor) and the quarantined rest."""
    cols = [
        lenient_int("VendorNumber").alias("VendorNumber"),
        strip_spaces("VendorName").alias("VendorName"),
        lenient_int("PONumber").alias("PONumber"),
        lenient_date("InvoiceDate").alias("InvoiceDate"),
        lenient_date("PODate").alias("PODate"),
        lenient_date("PayDate").alias("PayDate"),
        lenient_int("Quantity").alias("Quantity"),
        lenient_money("Dollars").alias("Dollars"),
        lenient_money("Freight").alias("Freight"),
        F.col("Approval"),
        F.col("landed_at"),
    ]
    return _split(invoices, _invoice_reason(), cols)


def type_price_list(price_list: DataFrame) -> DataFrame:
    """Every price-list row, typed, keyed by the raw brand text it is joined on.

    Nothing is dropped: a list row is only ever used through its raw text.
    """
    return price_list.select(
        F.col("Brand").alias("BrandText"),
        lenient_int("Brand").alias("Brand"),
        F.col("Description"),
        lenient_money("Price").alias("ActualPrice"),
        F.col("Volume").alias("VolumeText"),
        lenient_int("Volume").alias("Volume"),
        lenient_money("PurchasePrice").alias("PurchasePrice"),
        lenient_int("VendorNumber").alias("VendorNumber"),
    )


def validation_rejects(purchases: DataFrame, price_list: DataFrame, sales: DataFrame,
                       invoices: DataFrame) -> DataFrame:
    """Raw rows the summary's rules drop, counted per (source_table, reason).

    Purchases that pass the first three rules are checked against the price
    list last (``brand_not_listed``).  They are first counted per brand text,
    so the membership join works on distinct brands, not on lines.
    """
    p = purchases.select(purchase_reject_reason().alias("reason"), F.col("Brand"))
    p_failed = (p.where(F.col("reason").isNotNull()).groupBy("reason").count()
                .select(F.lit("purchase_lines").alias("source_table"), "reason",
                        F.col("count").alias("row_count")))
    passing = p.where(F.col("reason").isNull()).groupBy("Brand").agg(F.count(F.lit(1)).alias("n"))
    listed = price_list.select("Brand").distinct().withColumn("listed", F.lit(True))
    unlisted = (passing.join(listed, "Brand", "left")
                .where(F.col("listed").isNull())
                .agg(F.sum("n").alias("row_count"))
                .where(F.col("row_count").isNotNull())
                .select(F.lit("purchase_lines").alias("source_table"),
                        F.lit(BRAND_NOT_LISTED).alias("reason"), "row_count"))
    s_failed = (sales.select(_sales_reason().alias("reason")).where(F.col("reason").isNotNull())
                .groupBy("reason").count()
                .select(F.lit("retail_sales").alias("source_table"), "reason",
                        F.col("count").alias("row_count")))
    i_failed = (invoices.select(_invoice_reason().alias("reason")).where(F.col("reason").isNotNull())
                .groupBy("reason").count()
                .select(F.lit("vendor_invoices").alias("source_table"), "reason",
                        F.col("count").alias("row_count")))
    return (p_failed.unionByName(unlisted).unionByName(s_failed).unionByName(i_failed)
            .select(F.col("source_table"), F.col("reason"), F.col("row_count").cast("bigint")))


# Reference SQL (DuckDB) for the reject counts; raw tables are views named
# after the stored tables.  int/dec follow the same lenient rules as Spark.
INT_SQL = ("CASE WHEN regexp_full_match(trim({c}, ' '), '[+-]?[0-9]+') "
           "THEN TRY_CAST(trim({c}, ' ') AS BIGINT) END")
DEC_SQL = ("CASE WHEN regexp_full_match(trim({c}, ' '), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
           "THEN TRY_CAST(trim({c}, ' ') AS DECIMAL(18,2)) END")


def sql_int(c: str) -> str:
    return INT_SQL.format(c=c)


def sql_dec(c: str) -> str:
    return DEC_SQL.format(c=c)


VALIDATION_REJECTS_SQL = f"""
WITH p AS (
  SELECT Brand,
         CASE WHEN {sql_int('VendorNumber')} IS NULL THEN 'vendor_not_integer'
              WHEN {sql_int('Brand')} IS NULL THEN 'brand_not_integer'
              WHEN {sql_dec('PurchasePrice')} IS NULL OR {sql_dec('PurchasePrice')} <= 0
                THEN 'price_not_positive'
              WHEN Brand NOT IN (SELECT Brand FROM price_list) THEN 'brand_not_listed'
         END AS reason
  FROM purchase_lines
), s AS (
  SELECT CASE WHEN {sql_int('VendorNo')} IS NULL THEN 'vendor_not_integer'
              WHEN {sql_int('Brand')} IS NULL THEN 'brand_not_integer' END AS reason
  FROM retail_sales
), i AS (
  SELECT CASE WHEN {sql_int('VendorNumber')} IS NULL THEN 'vendor_not_integer' END AS reason
  FROM vendor_invoices
)
SELECT 'purchase_lines' AS source_table, reason, COUNT(*)::BIGINT AS row_count FROM p
WHERE reason IS NOT NULL GROUP BY reason
UNION ALL
SELECT 'retail_sales', reason, COUNT(*)::BIGINT FROM s WHERE reason IS NOT NULL GROUP BY reason
UNION ALL
SELECT 'vendor_invoices', reason, COUNT(*)::BIGINT FROM i WHERE reason IS NOT NULL GROUP BY reason
"""

_DATE_SQL = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
             "THEN TRY_CAST({c} AS DATE) END")


def sql_date(c: str) -> str:
    return _DATE_SQL.format(c=c)


TYPED_PURCHASE_LINES_SQL = f"""
SELECT {sql_int('VendorNumber')} AS VendorNumber, trim(VendorName, ' ') AS VendorName,
       {sql_int('Brand')} AS Brand, Brand AS BrandText, Description,
       {sql_dec('PurchasePrice')} AS PurchasePrice, {sql_int('Quantity')} AS Quantity,
       {sql_dec('Dollars')} AS Dollars, {sql_int('PONumber')} AS PONumber, landed_at
FROM purchase_lines
WHERE {sql_int('VendorNumber')} IS NOT NULL AND {sql_int('Brand')} IS NOT NULL
  AND {sql_dec('PurchasePrice')} > 0
"""

TYPED_RETAIL_SALES_SQL = f"""
SELECT {sql_int('VendorNo')} AS VendorNumber, {sql_int('Brand')} AS Brand,
       {sql_int('SalesQuantity')} AS SalesQuantity, {sql_dec('SalesDollars')} AS SalesDollars,
       {sql_dec('SalesPrice')} AS SalesPrice, {sql_dec('ExciseTax')} AS ExciseTax,
       {sql_date('SalesDate')} AS SalesDate, landed_at
FROM retail_sales
WHERE {sql_int('VendorNo')} IS NOT NULL AND {sql_int('Brand')} IS NOT NULL
"""

TYPED_VENDOR_INVOICES_SQL = f"""
SELECT {sql_int('VendorNumber')} AS VendorNumber, trim(VendorName, ' ') AS VendorName,
       {sql_int('PONumber')} AS PONumber, {sql_date('InvoiceDate')} AS InvoiceDate,
       {sql_date('PODate')} AS PODate, {sql_date('PayDate')} AS PayDate,
       {sql_int('Quantity')} AS Quantity, {sql_dec('Dollars')} AS Dollars,
       {sql_dec('Freight')} AS Freight, Approval, landed_at
FROM vendor_invoices
WHERE {sql_int('VendorNumber')} IS NOT NULL
"""

TYPED_PRICE_LIST_SQL = f"""
SELECT Brand AS BrandText, {sql_int('Brand')} AS Brand, Description,
       {sql_dec('Price')} AS ActualPrice, Volume AS VolumeText, {sql_int('Volume')} AS Volume,
       {sql_dec('PurchasePrice')} AS PurchasePrice, {sql_int('VendorNumber')} AS VendorNumber
FROM price_list
"""
