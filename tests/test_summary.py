"""The vendor summary: a hand-worked example and lenient casts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from cellarmetrics.functions.casts import lenient_date, lenient_int, lenient_money
from cellarmetrics.functions.numeric import rounded_quotient

# Made-up raw lines covering the summary's edge cases.
PURCHASES = [
    ("1", " ACME  ", "10", "Gin", "10.00", "6", "60.00"),
    ("1", "ACME", "10", "Gin", "10.00", "4", "40.00"),
    ("1", "ACME", "10", "Gin", "12.00", "5", "60.00"),
    ("1", "ACME", "20", "Rum", "5.00", "8", "40.00"),
    ("2", "BETA", "30", "Ale", "4.00", "3", "bad"),
    ("2", "BETA", "40", "Dry", "0.004", "9", "0.04"),
    ("2", "BETA", "99", "Port", "7.00", "1", "7.00"),
    ("2", "BETA", "010", "Gin", "10.00", "1", "10.00"),
    ("x", "BAD", "10", "Gin", "10.00", "1", "10.00"),
]
PRICES = [("10", "15.00", "750"), ("20", "8.00", "162.5"), ("30", "5.00", "375"), ("40", "3.00", "50")]
SALES = [("1", "10", "5", "75.00", "15.00", "0.50"), ("1", "10", "3", "45.00", "15.00", "0.30"),
         ("2", "30", "2", "10.00", "5.00", "0.10"), ("3", "10", "1", "15.00", "15.00", "0.10")]
INVOICES = [("1", "2.50"), ("1", "1.005"), ("x", "9.00")]

EXPECTED = """
1,ACME,10,Gin,10.00,15.00,750,10,100.00,8,120.00,30.00,0.80,3.51,20.00,16.67,0.80,1.20
1,ACME,10,Gin,12.00,15.00,750,5,60.00,8,120.00,30.00,0.80,3.51,60.00,50.00,1.60,2.00
1,ACME,20,Rum,5.00,8.00,0,8,40.00,0,0.00,0.00,0.00,3.51,-40.00,0.00,0.00,0.00
2,BETA,30,Ale,4.00,5.00,375,3,0.00,2,10.00,5.00,0.10,0.00,0.00,0.00,0.67,0.00
"""


def _frames(spark):
    p = spark.createDataFrame(PURCHASES, "VendorNumber string, VendorName string, Brand string, "
                                         "Description string, PurchasePrice string, Quantity string, "
                                         "Dollars string")
    lst = spark.createDataFrame(PRICES, "Brand string, Price string, Volume string")
    s = spark.createDataFrame(SALES, "VendorNo string, Brand string, SalesQuantity string, "
                                     "SalesDollars string, SalesPrice string, ExciseTax string")
    i = spark.createDataFrame(INVOICES, "VendorNumber string, Freight string")
    return p, lst, s, i


def test_lenient_casts(spark):
    # Made-up raw text values, including malformed ones.
    rows = [(" 12",), ("01000123",), ("+7",), ("-3",), ("12.0",), ("1e3",), ("",), ("n/a",),
            ("9223372036854775808",), ("\t5",), ("1.005",), ("-1.005",), ("0.004",), (".5",),
            ("2024-02-30",), ("2024-02-03",)]
    df = spark.createDataFrame(rows, "x string").select(
        "x", lenient_int("x").alias("i"), lenient_money("x").alias("d"), lenient_date("x").alias("t"))
    got = {r.x: (r.i, r.d, r.t) for r in df.collect()}
    assert got[" 12"][0] == 12 and got["01000123"][0] == 1000123 and got["+7"][0] == 7
    assert got["-3"][0] == -3
    for bad in ("12.0", "1e3", "", "n/a", "9223372036854775808", "\t5"):
        assert got[bad][0] is None, bad
    assert got["1.005"][1] == Decimal("1.01") and got["-1.005"][1] == Decimal("-1.01")
    assert got["0.004"][1] == Decimal("0.00") and got[".5"][1] == Decimal("0.50")
    assert got["1e3"][1] is None and got["n/a"][1] is None and got[""][1] is None
    assert got["2024-02-30"][2] is None and str(got["2024-02-03"][2]) == "2024-02-03"


def test_rounded_quotient_is_exact(spark):
    # 2/3 -> 0.67; -1/8 -> -0.13 (half away from zero); 1/200 -> 0.01; x/0 -> 0
    rows = [(Decimal("2.00"), Decimal("3.00")), (Decimal("-1.00"), Decimal("8.00")),
            (Decimal("1.00"), Decimal("200.00")), (Decimal("5.00"), Decimal("0.00")),
            (None, Decimal("1.00"))]
    df = spark.createDataFrame(rows, "a decimal(18,2), b decimal(18,2)")
    got = [r.q for r in df.select(rounded_quotient(F.col("a"), F.col("b")).alias("q")).collect()]
    assert got == [Decimal("0.67"), Decimal("-0.13"), Decimal("0.01"), Decimal("0.00"), None]


def test_blank_integer_can_read_as_zero(spark):
    df = spark.createDataFrame([("",), ("  ",), ("7",), ("x",)], "x string")
    got = [r.v for r in df.select(lenient_int("x", blank_as_zero=True).alias("v")).collect()]
    assert got == [0, 0, 7, None]
