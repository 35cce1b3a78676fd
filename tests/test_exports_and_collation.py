"""The ordered export, and purchase totals with text compared as databases do."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from cellarmetrics.operators import quality


def test_totals_with_text_compared_as_databases_do(spark):
    # Made-up lines: 'abc ' and 'ABC' are one text for a database, ' abc' and 'äbc' are others.
    line = "VendorNumber string, VendorName string, Brand string, Description string, PurchasePrice string, Quantity string, Dollars string"
    purchases = spark.createDataFrame([
        ("1", "Ann", "10", "abc ", "2", "1", "2.00"), ("1", "ANN", "10", "ABC", "2", "1", "2.00"),
        ("1", "Ann", "10", " abc", "2", "1", "2.00"), ("1", "Ann", "10 ", "äbc", "2", "1", "5.00"),
        ("2", "Bob", "010", "x", "2", "1", "7.00"), ("3", "Cy", "12 ", "x", "2", "1", "")], line)
    prices = spark.createDataFrame([("10", "3", "Unknown"), ("10", "3", "UNKNOWN "), ("12", "1", "5")],
                                   "Brand string, Price string, Volume string")
    found = {row.VendorNumber: tuple(row)[1:] for row in quality.database_comparison(purchases, prices).collect()}
    # Exact: three texts under two volumes.  Database: 'abc', ' abc' and 'äbc' under one, each list row counting.
    assert found == {1: (6, Decimal("12.00"), 3, Decimal("22.00")), 3: (0, Decimal("0.00"), 1, Decimal("0.00"))}
