"""Readers for the raw landing tables stored as Parquet.

The four business tables keep the CSV text exactly as it arrived (every
business column a string); only ``landed_at`` is typed.  Readers select the
columns a job needs so Parquet scans prune the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

PURCHASE_LINES = "purchase_lines"
PRICE_LIST = "price_list"
RETAIL_SALES = "retail_sales"
VENDOR_INVOICES = "vendor_invoices"
LANDED_FILES = "landed_files"

# Business columns of each raw table in stored order (all text).
RAW_COLUMNS = {
    PURCHASE_LINES: ["Store", "Brand", "Description", "Size", "VendorNumber", "VendorName",
                     "PONumber", "PODate", "ReceivingDate", "PurchasePrice", "Quantity",
                     "Dollars", "Classification"],
    PRICE_LIST: ["Brand", "Description", "Price", "Size", "Volume", "Classification",
                 "PurchasePrice", "VendorNumber", "VendorName"],
    RETAIL_SALES: ["Store", "Brand", "Description", "Size", "SalesQuantity", "SalesDollars",
                   "SalesPrice", "SalesDate", "Volume", "Classification", "ExciseTax",
                   "VendorNo", "VendorName"],
    VENDOR_INVOICES: ["VendorNumber", "VendorName", "InvoiceDate", "PONumber", "PODate",
                      "PayDate", "Quantity", "Dollars", "Freight", "Approval"],
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


@dataclass(frozen=True)
class RawTables:
    """The four raw business tables a summary is built from."""

    purchases: DataFrame
    price_list: DataFrame
    sales: DataFrame
    invoices: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RawTables":
        return cls(
            purchases=read_table(spark, folder, PURCHASE_LINES),
            price_list=read_table(spark, folder, PRICE_LIST),
            sales=read_table(spark, folder, RETAIL_SALES),
            invoices=read_table(spark, folder, VENDOR_INVOICES),
        )

    @classmethod
    def from_loaded(cls, tables: dict[str, DataFrame]) -> "RawTables":
        """Build from CSV-loaded tables named as the landing files are
        (purchases, purchase_prices, sales, vendor_invoice)."""
        return cls(purchases=tables["purchases"], price_list=tables["purchase_prices"],
                   sales=tables["sales"], invoices=tables["vendor_invoice"])
