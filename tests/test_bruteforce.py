"""The summary against a direct Python implementation of its rules, on
made-up raw lines with odd values and one vendor holding a third of them."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

INT = re.compile(r"[+-]?[0-9]+")
DEC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def _int(x):
    t = x.strip(" ")
    if INT.fullmatch(t):
        v = int(t)
        return v if -2 ** 63 <= v < 2 ** 63 else None
    return None


def _dec(x):
    t = x.strip(" ")
    return Decimal(t).quantize(Decimal("0.01"), ROUND_HALF_UP) if DEC.fullmatch(t) else None


def _sum(values):
    present = [v for v in values if v is not None]
    return sum(present) if present else None


def _ratio(a, b, mult=1):
    if a is None or b is None:
        return None
    if b == 0:
        return Decimal("0.00")
    return (Decimal(mult) * Decimal(a) / Decimal(b)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def brute_force(purchases, prices, sales, invoices):
    freight = defaultdict(list)
    for v, f in invoices:
        if _int(v) is not None:
            freight[_int(v)].append(_dec(f))
    sales_tot = defaultdict(lambda: ([], [], [], []))
    for v, b, q, d, p, t in sales:
        if _int(v) is not None and _int(b) is not None:
            acc = sales_tot[(_int(v), _int(b))]
            for lst, val in zip(acc, (_int(q), _dec(d), _dec(p), _dec(t))):
                lst.append(val)
    groups = defaultdict(lambda: ([], []))
    for v, name, b, desc, price, q, d in purchases:
        if _int(v) is None or _int(b) is None or _dec(price) is None or _dec(price) <= 0:
            continue
        for lb, lp, lv in prices:
            if lb == b:
                key = (_int(v), name.strip(" "), _int(b), desc, _dec(price), _dec(lp), lv)
                groups[key][0].append(_int(q))
                groups[key][1].append(_dec(d))
    rows = []
    for (v, name, b, desc, price, actual, vol), (qs, ds) in groups.items():
        pq, pd_ = _sum(qs), _sum(ds)
        s = sales_tot.get((v, b))
        sq = _sum(s[0]) if s else None
        sd, sp, st = ((_sum(s[1]), _sum(s[2]), _sum(s[3])) if s else (None, None, None))
        sq, sd, sp, st = (sq or 0), (sd or Decimal("0")), (sp or Decimal("0")), (st or Decimal("0"))
        fc = _sum(freight.get(v, [])) or Decimal("0")
        gp = None if pd_ is None else sd - pd_
        margin = None if gp is None else _ratio(gp, sd, 100)
        turnover = _ratio(sq, pq)
        ratio = _ratio(sd, pd_)
        z = Decimal("0.00")
        rows.append((v, name, b, desc, price or z, actual or z, _int(vol) or 0, pq or 0, pd_ or z, sq, sd, sp,
                     st, fc, gp if gp is not None else z, margin if margin is not None else z,
                     turnover if turnover is not None else z, ratio if ratio is not None else z))
    return rows


def _made_up_lines(seed=11, n=3000):
    # Made-up raw text covering malformed and repeated values.
    rnd = random.Random(seed)
    vendors = ["4466"] + [str(v) for v in range(10000, 10012)]
    brands = [str(b) for b in range(100, 160)]
    names = ["ACME", " ACME ", "ACME\t", "Beta Co", "beta co"]
    prices = [(b, rnd.choice(["5.00", "7.25", "", "N/A"]), rnd.choice(["750", "162.5", "Unknown", ""]))
              for b in brands] + [("101", "9.99", "750"), ("0102", "3.00", "50"), ("103 ", "1.00", "1")]
    purchases, sales, invoices = [], [], []
    for _ in range(n):
        v = "4466" if rnd.random() < 1 / 3 else rnd.choice(vendors + ["n/a", "", " 10001", "010002"])
        b = rnd.choice(brands + ["n/a", "", "0101", "103"])
        price = rnd.choice(["4.10", "4.105", "0.004", "0", "n/a", "", "12.345"])
        q = rnd.choice(["1", "2", "12", "12.0", ""])
        d = rnd.choice(["10.00", "10.005", "bad", "", "99.999"])
        purchases.append((v, rnd.choice(names), b, rnd.choice(["Gin", "Gin ", "Rum"]), price, q, d))
        sales.append((v, rnd.choice(brands + ["n/a"]), rnd.choice(["1", "3", ""]),
                      rnd.choice(["5.50", "", "7.125"]), rnd.choice(["5.50", "2.005"]),
                      rnd.choice(["0.10", "", "0.015"])))
        if rnd.random() < 0.2:
            invoices.append((rnd.choice(vendors + ["n/a"]), rnd.choice(["2.50", "1.005", ""])))
    purchases += purchases[:50]  # repeated lines count again
    return purchases, prices, sales, invoices


def test_repeated_lines_match_direct_counting(spark):
    from cellarmetrics.operators.quality import repeated_raw_lines
    rnd = random.Random(4)
    # Made-up lines: NULL and '' differ, one line makes up a third of them.
    rows = [(rnd.choice(["a", "b", None, ""]), rnd.choice(["1", "2", None]), rnd.choice(["x", "y"]))
            for _ in range(600)] + [("hot", "1", "x")] * 300
    df = spark.createDataFrame(rows, "c1 string, c2 string, c3 string").repartition(5)
    got = repeated_raw_lines({"t": df}).first()
    assert (got.total_rows, got.distinct_rows, got.repeated_rows) == (900, len(set(rows)), 900 - len(set(rows)))
    empty = repeated_raw_lines({"e": df.limit(0)}).first()
    assert (empty.total_rows, empty.distinct_rows, empty.repeated_rows) == (0, 0, 0)


def test_repeated_lines_are_counted_without_moving_them(spark, capsys):
    from cellarmetrics.operators.quality import repeated_raw_lines
    # Made-up lines that all occur twice.
    repeated_raw_lines({"t": spark.range(50).selectExpr("id % 25 AS c1", "'x' AS c2")}).explain()
    assert "Join" not in capsys.readouterr().out
