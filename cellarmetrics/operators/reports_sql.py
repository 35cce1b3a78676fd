"""Reference SQL (DuckDB) for the reports in ``reports``, ``profiling`` and
the landing-file selection, used to test the Spark jobs.

Raw tables are views named after the stored tables.  Money is summed as
exact decimals and converted to double once, as the Spark jobs do.
"""

from __future__ import annotations

from collections.abc import Sequence

from cellarmetrics.operators.summary import NUMERIC_COLUMNS

def quantile_sql(values_sql: str, value_col: str, probs: dict[str, float],
                 group_cols: Sequence[str] = ()) -> str:
    """DuckDB reference SQL for the same interpolated quantiles.

    ``values_sql`` is a query producing ``group_cols`` and ``value_col``.
    """
    g = ", ".join(group_cols)
    gsel = (g + ", ") if g else ""
    part = f"PARTITION BY {g} " if g else ""
    join = " AND ".join(f"r.{c} IS NOT DISTINCT FROM w.{c}" for c in group_cols) or "TRUE"
    wanted = " UNION ALL ".join(
        f"SELECT '{k}' AS name, {float(q)!r}::DOUBLE AS q" for k, q in probs.items())
    cols = ", ".join(f"MAX(CASE WHEN name = '{k}' THEN qv END) AS {k}" for k in probs)
    return f"""
WITH vals AS (SELECT {gsel}{value_col}::DOUBLE AS v FROM ({values_sql}) x
              WHERE {value_col} IS NOT NULL),
r AS (SELECT {gsel}v, ROW_NUMBER() OVER ({part}ORDER BY v) - 1 AS rk,
             COUNT(*) OVER ({part.strip()}) AS n FROM vals),
w AS (SELECT DISTINCT {gsel}n FROM r),
t AS (SELECT w.*, p.name, (n - 1)::DOUBLE * p.q AS h FROM w, ({wanted}) p),
pq AS (
  SELECT {', '.join('t.' + c for c in group_cols) + ', ' if g else ''}t.name, t.n, t.h,
         MAX(CASE WHEN r.rk = floor(t.h) THEN r.v END) AS lo,
         MAX(CASE WHEN r.rk = least(floor(t.h) + 1, t.n - 1) THEN r.v END) AS hi
  FROM t JOIN r ON {join.replace('w.', 't.')}
  GROUP BY {', '.join('t.' + c for c in group_cols) + ', ' if g else ''}t.name, t.n, t.h
)
SELECT {gsel}n, {cols} FROM (
  SELECT *, lo + (h - floor(h)) * (hi - lo) AS qv FROM pq) z
GROUP BY {gsel}n
"""


# The stored summary is a table of its own, as it is for the reports.
_S = "s AS (SELECT * FROM final_summary)"
_C = ("c AS (SELECT * FROM s WHERE GrossProfit > 0 AND ProfitMargin > 0 "
      "AND TotalSalesQuantity > 0)")
_WITH = f"WITH {_S}, {_C}"


def _r2(x: str) -> str:
    """Round a double to 2 places, halves to even."""
    return f"(round_even(({x}) * 100.0, 0) / 100.0)"


PROFITABLE_SUMMARY_ROWS_SQL = f"{_WITH} SELECT * FROM c"

_ORDER = ("TotalPurchaseDollars DESC, VendorNumber, Brand, PurchasePrice, ActualPrice, "
          "VendorName, Description")

SUMMARY_BY_PURCHASES_SQL = f"""WITH {_S}
SELECT *, ROW_NUMBER() OVER (ORDER BY {_ORDER})::BIGINT AS rank_no FROM s"""

SUMMARY_PREVIEW_SQL = f"""WITH {_S}
SELECT * FROM (SELECT *, ROW_NUMBER() OVER (ORDER BY {_ORDER})::BIGINT AS rank_no FROM s)
WHERE rank_no <= 10"""

_BRAND = ("bp AS (SELECT Description, SUM(TotalSalesDollars)::DOUBLE AS TotalSalesDollars, "
          "SUM(ProfitMargin)::DOUBLE / COUNT(ProfitMargin)::DOUBLE AS ProfitMargin "
          "FROM c GROUP BY Description)")

BRAND_PERFORMANCE_SQL = f"{_WITH}, {_BRAND} SELECT * FROM bp"

_VENDOR = ("vp AS (SELECT VendorName, SUM(TotalPurchaseDollars)::DOUBLE AS TotalPurchaseDollars, "
           "SUM(GrossProfit)::DOUBLE AS GrossProfit, "
           "SUM(TotalSalesDollars)::DOUBLE AS TotalSalesDollars FROM c GROUP BY VendorName)")

VENDOR_PERFORMANCE_SQL = f"{_WITH}, {_VENDOR} SELECT * FROM vp"

_CONTRIB = (f"pc AS (SELECT VendorName, {_r2('TotalPurchaseDollars')} AS TotalPurchaseDollars, "
            f"{_r2('GrossProfit')} AS GrossProfit, {_r2('TotalSalesDollars')} AS TotalSalesDollars, "
            f"{_r2('CASE WHEN t = 0 THEN NULL ELSE TotalPurchaseDollars / t * 100.0 END')} "
            "AS PurchaseContribution "
            "FROM vp, (SELECT SUM(TotalPurchaseDollars)::DOUBLE AS t FROM c) tot)")

PURCHASE_CONTRIBUTION_SQL = f"{_WITH}, {_VENDOR}, {_CONTRIB} SELECT * FROM pc"

_TOP = ("top AS (SELECT VendorName, ROW_NUMBER() OVER (ORDER BY SUM(TotalSalesDollars) DESC, "
        "VendorName)::INTEGER AS rank_no FROM c GROUP BY VendorName "
        "ORDER BY SUM(TotalSalesDollars) DESC, VendorName LIMIT 10)")
_CARD = ("card AS (SELECT top.rank_no, top.VendorName, pc.TotalSalesDollars, "
         "pc.TotalPurchaseDollars, pc.GrossProfit, pc.PurchaseContribution "
         "FROM top JOIN pc USING (VendorName))")
_CARD_WITH = f"{_WITH}, {_VENDOR}, {_CONTRIB}, {_TOP}, {_CARD}"

TOP_VENDOR_SCORECARD_SQL = f"{_CARD_WITH} SELECT * FROM card"

TOP_VENDOR_SHARE_SQL = f"{_CARD_WITH} SELECT {_r2('SUM(PurchaseContribution)')} AS TopVendorShare FROM card"

PARETO_CUMULATIVE_SQL = f"""{_CARD_WITH}
SELECT rank_no, VendorName, PurchaseContribution,
       (SUM(round_even(PurchaseContribution * 100.0, 0)::BIGINT)
          OVER (ORDER BY rank_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DOUBLE / 100.0
         AS CumulativeContribution
FROM card"""

TOP_VENDORS_WITH_OTHER_SQL = f"""{_CARD_WITH}
SELECT VendorName, PurchaseContribution FROM card
UNION ALL
SELECT 'Other Vendors', rest::DOUBLE / 100.0 FROM (
  SELECT 10000 - COALESCE(SUM(round_even(PurchaseContribution * 100.0, 0)::BIGINT), 0) AS rest
  FROM card) WHERE rest > 0"""

TOP_VENDORS_BY_SALES_SQL = f"""{_WITH}
SELECT ROW_NUMBER() OVER (ORDER BY s DESC, VendorName)::INTEGER AS rank_no, VendorName,
       s::DOUBLE AS TotalSalesDollars
FROM (SELECT VendorName, SUM(TotalSalesDollars) AS s FROM c GROUP BY 1)
ORDER BY s DESC, VendorName LIMIT 10"""

TOP_BRANDS_BY_SALES_SQL = f"""{_WITH}
SELECT ROW_NUMBER() OVER (ORDER BY s DESC, Description)::INTEGER AS rank_no, Description,
       s::DOUBLE AS TotalSalesDollars
FROM (SELECT Description, SUM(TotalSalesDollars) AS s FROM c GROUP BY 1)
ORDER BY s DESC, Description LIMIT 10"""

TOP_CATEGORIES_SQL = f"""{_WITH}
SELECT * FROM (
  SELECT 'VendorName' AS column_name, VendorName AS value, COUNT(*)::BIGINT AS row_count,
         ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, VendorName)::INTEGER AS rank_no
  FROM c GROUP BY VendorName) WHERE rank_no <= 10
UNION ALL
SELECT * FROM (
  SELECT 'Description' AS column_name, Description AS value, COUNT(*)::BIGINT AS row_count,
         ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, Description)::INTEGER AS rank_no
  FROM c GROUP BY Description) WHERE rank_no <= 10"""

SLOW_MOVING_VENDORS_SQL = f"""{_WITH}
SELECT * FROM (
  SELECT ROW_NUMBER() OVER (ORDER BY m, VendorName)::INTEGER AS rank_no, VendorName,
         m AS StockTurnover
  FROM (SELECT VendorName, SUM(StockTurnover)::DOUBLE / COUNT(StockTurnover)::DOUBLE AS m
        FROM c WHERE StockTurnover < 1 GROUP BY 1))
WHERE rank_no <= 10"""

_BQ15 = quantile_sql("SELECT TotalSalesDollars FROM bp", "TotalSalesDollars", {"brand_sales_q15": 0.15})
_BQ85 = quantile_sql("SELECT ProfitMargin FROM bp", "ProfitMargin", {"brand_margin_q85": 0.85})
_RQ = quantile_sql("SELECT TotalSalesDollars FROM c", "TotalSalesDollars",
                   {"row_sales_q25": 0.25, "row_sales_q75": 0.75})

QUANTILE_THRESHOLDS_SQL = f"""{_WITH}, {_BRAND}
SELECT a.brand_sales_q15, b.brand_margin_q85, r.row_sales_q25, r.row_sales_q75
FROM ({_BQ15}) a, ({_BQ85}) b, ({_RQ}) r"""

OPPORTUNITY_BRANDS_SQL = f"""{_WITH}, {_BRAND}
SELECT bp.* FROM bp, ({_BQ15}) a, ({_BQ85}) b
WHERE bp.TotalSalesDollars < a.brand_sales_q15 AND bp.ProfitMargin > b.brand_margin_q85"""

LOW_SALES_BRANDS_SQL = f"{_WITH}, {_BRAND} SELECT * FROM bp WHERE TotalSalesDollars < 10000"

_UNSOLD = "((TotalPurchaseQuantity - TotalSalesQuantity)::DECIMAL(20,0) * PurchasePrice)"

TOTAL_UNSOLD_CAPITAL_SQL = f"""{_WITH}
SELECT COALESCE(SUM({_UNSOLD}), 0)::DECIMAL(38,2) AS TotalUnsoldCapital FROM c"""


def _dollar_sql(v: str) -> str:
    return (f"CASE WHEN {v} IS NULL THEN NULL "
            f"WHEN abs({v}) >= 1e6 THEN '$' || printf('%.2f', {v} / 1e6) || 'M' "
            f"WHEN abs({v}) >= 1e3 THEN '$' || printf('%.2f', {v} / 1e3) || 'K' "
            f"ELSE '$' || printf('%.0f', {v}) END")


UNSOLD_CAPITAL_BY_VENDOR_SQL = f"""{_WITH}
SELECT rank_no, VendorName, u AS UnsoldInventory, {_dollar_sql('u::DOUBLE')} AS UnsoldInventoryText
FROM (SELECT VendorName, u, ROW_NUMBER() OVER (ORDER BY u DESC, VendorName)::INTEGER AS rank_no
      FROM (SELECT VendorName, SUM({_UNSOLD})::DECIMAL(38,2) AS u FROM c GROUP BY 1))
WHERE rank_no <= 10"""

_EDGES = quantile_sql("SELECT TotalPurchaseQuantity FROM c", "TotalPurchaseQuantity",
                      {"e0": 0.0, "e1": 1.0 / 3.0, "e2": 2.0 / 3.0, "e3": 1.0})
_BUCKET = ("CASE WHEN q <= e.e1 THEN 1 WHEN q <= e.e2 THEN 2 ELSE 3 END")

ORDER_SIZE_BUCKETS_SQL = f"""{_WITH}, e AS ({_EDGES}),
labels AS (SELECT * FROM (VALUES ('Small', 1), ('Medium', 2), ('Large', 3)) t(OrderSize, ordinal)),
b AS (SELECT {_BUCKET} AS ordinal, COUNT(*) AS n
      FROM (SELECT TotalPurchaseQuantity::DOUBLE AS q FROM c) x, e GROUP BY 1)
SELECT labels.OrderSize, labels.ordinal::INTEGER AS ordinal,
       CASE labels.ordinal WHEN 1 THEN e.e0 WHEN 2 THEN e.e1 ELSE e.e2 END AS lower_edge,
       CASE labels.ordinal WHEN 1 THEN e.e1 WHEN 2 THEN e.e2 ELSE e.e3 END AS upper_edge,
       COALESCE(b.n, 0)::BIGINT AS row_count
FROM labels CROSS JOIN e LEFT JOIN b ON b.ordinal = labels.ordinal"""

BULK_UNIT_PRICE_SQL = f"""{_WITH}, e AS ({_EDGES}),
labels AS (SELECT * FROM (VALUES ('Small', 1), ('Medium', 2), ('Large', 3)) t(OrderSize, ordinal)),
b AS (SELECT {_BUCKET} AS ordinal, AVG(u) AS m
      FROM (SELECT TotalPurchaseQuantity::DOUBLE AS q,
                   CASE WHEN TotalPurchaseQuantity = 0 THEN NULL
                        ELSE TotalPurchaseDollars::DOUBLE / TotalPurchaseQuantity::DOUBLE END AS u
            FROM c) x, e GROUP BY 1)
SELECT labels.OrderSize, b.m AS UnitPurchasePrice
FROM labels LEFT JOIN b ON b.ordinal = labels.ordinal"""

_CURRENT = """cur AS (
  SELECT rel_path, landed_at, file_id, folder, size_bytes FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY rel_path ORDER BY landed_at DESC, file_id DESC) AS k
    FROM landed_files) WHERE k = 1)"""

LANDING_FILES_DIRECT_SQL = f"""WITH {_CURRENT},
cand AS (
  SELECT regexp_extract(rel_path, '^(data|logs)/([^/]+)$', 2) AS name, * FROM cur
  WHERE size_bytes > 0 AND regexp_full_match(rel_path, '(data|logs)/[^/]+')
    AND split_part(rel_path, '/', 1) = folder
    AND lower(regexp_extract(rel_path, '^(data|logs)/([^/]+)$', 2)) LIKE '%.csv')
SELECT table_name, rel_path, file_id, landed_at FROM (
  SELECT substr(name, 1, length(name) - 4) AS table_name, rel_path, file_id, landed_at,
         ROW_NUMBER() OVER (PARTITION BY substr(name, 1, length(name) - 4)
                            ORDER BY CASE WHEN folder = 'data' THEN 0 ELSE 1 END DESC,
                                     rel_path DESC) AS k
  FROM cand) WHERE k = 1"""

LANDING_FILES_RECURSIVE_SQL = f"""WITH {_CURRENT},
cand AS (
  SELECT string_split(rel_path, '/')[-1] AS name, * FROM cur
  WHERE size_bytes > 0 AND starts_with(rel_path, 'data/') AND ends_with(rel_path, '.csv'))
SELECT table_name, rel_path, file_id, landed_at FROM (
  SELECT substr(name, 1, length(name) - 4) AS table_name, rel_path, file_id, landed_at,
         ROW_NUMBER() OVER (PARTITION BY substr(name, 1, length(name) - 4)
                            ORDER BY rel_path DESC) AS k
  FROM cand) WHERE k = 1"""

DOLLAR_FORMATTED_REPORT_SQL = f"""{_CARD_WITH}
SELECT rank_no, VendorName, {_dollar_sql('TotalSalesDollars')} AS TotalSalesDollars,
       {_dollar_sql('TotalPurchaseDollars')} AS TotalPurchaseDollars,
       {_dollar_sql('GrossProfit')} AS GrossProfit, PurchaseContribution
FROM card"""

PURCHASE_CONCENTRATION_REPORT_SQL = f"""{_CARD_WITH},
cum AS (
  SELECT card.*, (SUM(round_even(PurchaseContribution * 100.0, 0)::BIGINT)
           OVER (ORDER BY rank_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DOUBLE / 100.0
           AS CumulativeContribution
  FROM card)
SELECT * FROM cum
UNION ALL
SELECT 11, 'Other Vendors', NULL, NULL, NULL, rest::DOUBLE / 100.0, 100.0 FROM (
  SELECT 10000 - COALESCE(SUM(round_even(PurchaseContribution * 100.0, 0)::BIGINT), 0) AS rest
  FROM card) WHERE rest > 0"""

PROMOTION_CANDIDATES_REPORT_SQL = f"""{_WITH}, {_BRAND}
SELECT bp.Description, bp.TotalSalesDollars, bp.ProfitMargin,
       COALESCE(bp.TotalSalesDollars < a.brand_sales_q15 AND bp.ProfitMargin > b.brand_margin_q85, FALSE)
         AS is_candidate
FROM bp, ({_BQ15}) a, ({_BQ85}) b
WHERE bp.TotalSalesDollars < 10000"""

_PRICED = f"""e AS ({_EDGES}),
priced AS (
  SELECT CASE WHEN q <= e.e1 THEN 1 WHEN q <= e.e2 THEN 2 ELSE 3 END AS ordinal, u
  FROM (SELECT TotalPurchaseQuantity::DOUBLE AS q,
               CASE WHEN TotalPurchaseQuantity = 0 THEN NULL
                    ELSE TotalPurchaseDollars::DOUBLE / TotalPurchaseQuantity::DOUBLE END AS u
        FROM c) x, e)"""

BULK_PRICING_REPORT_SQL = f"""{_WITH}, {_PRICED},
labels AS (SELECT * FROM (VALUES ('Small', 1), ('Medium', 2), ('Large', 3)) t(OrderSize, ordinal)),
counts AS (SELECT ordinal, COUNT(*) AS n, AVG(u) AS m FROM priced GROUP BY 1),
med AS ({quantile_sql("SELECT ordinal, u FROM priced", "u", {"median_unit_price": 0.5}, ["ordinal"])})
SELECT labels.OrderSize, labels.ordinal::INTEGER AS ordinal,
       CASE labels.ordinal WHEN 1 THEN e.e0 WHEN 2 THEN e.e1 ELSE e.e2 END AS lower_edge,
       CASE labels.ordinal WHEN 1 THEN e.e1 WHEN 2 THEN e.e2 ELSE e.e3 END AS upper_edge,
       COALESCE(counts.n, 0)::BIGINT AS row_count, counts.m AS mean_unit_price,
       med.median_unit_price
FROM labels CROSS JOIN e LEFT JOIN counts ON counts.ordinal = labels.ordinal
LEFT JOIN med ON med.ordinal = labels.ordinal"""

ANALYSIS_FRAME_SQL = f"""{_WITH}, e AS ({_EDGES})
SELECT c.*, CASE WHEN TotalPurchaseQuantity = 0 THEN NULL
                 ELSE TotalPurchaseDollars::DOUBLE / TotalPurchaseQuantity::DOUBLE END AS UnitPurchasePrice,
       CASE WHEN TotalPurchaseQuantity::DOUBLE <= e.e1 THEN 'Small'
            WHEN TotalPurchaseQuantity::DOUBLE <= e.e2 THEN 'Medium' ELSE 'Large' END AS OrderSize,
       {_UNSOLD}::DECIMAL(38,2) AS UnsoldInventory
FROM c, e"""

_Q_ROWS = quantile_sql("SELECT TotalSalesDollars FROM c", "TotalSalesDollars", {"p25": 0.25, "p75": 0.75})

SALES_COHORTS_SQL = f"""{_WITH}
SELECT cohort, VendorNumber, VendorName, Brand, Description, PurchasePrice::DOUBLE AS PurchasePrice,
       TotalSalesDollars::DOUBLE AS TotalSalesDollars, ProfitMargin::DOUBLE AS ProfitMargin
FROM (SELECT 'top' AS cohort, c.* FROM c, ({_Q_ROWS}) q WHERE TotalSalesDollars::DOUBLE >= q.p75
      UNION ALL
      SELECT 'low', c.* FROM c, ({_Q_ROWS}) q WHERE TotalSalesDollars::DOUBLE <= q.p25)
WHERE ProfitMargin IS NOT NULL"""


def _long_sql(frame: str) -> str:
    return " UNION ALL ".join(f"SELECT '{col}' AS column_name, {col}::DOUBLE AS value FROM {frame}"
                              for col in NUMERIC_COLUMNS)


DESCRIBE_NUMERIC_SQL = f"""WITH {_S}, long AS ({_long_sql('s')}),
q AS ({quantile_sql("SELECT column_name, value FROM long", "value",
                    {"q25": 0.25, "q50": 0.5, "q75": 0.75}, ["column_name"])})
SELECT m.column_name, m.count, m.mean, m.std, m.min, q.q25, q.q50, q.q75, m.max
FROM (SELECT column_name, COUNT(value)::BIGINT AS count, AVG(value) AS mean,
             STDDEV_SAMP(value) AS std, MIN(value) AS min, MAX(value) AS max
      FROM long GROUP BY 1) m LEFT JOIN q USING (column_name)"""

BOX_STATS_SQL = f"""WITH {_S}, long AS ({_long_sql('s')}),
q AS ({quantile_sql("SELECT column_name, value FROM long", "value",
                    {"q1": 0.25, "q2": 0.5, "q3": 0.75}, ["column_name"])}),
w AS (
  SELECT q.column_name, q.q1, q.q2, q.q3,
         CASE WHEN MIN(CASE WHEN value >= q1 - 1.5 * (q3 - q1) THEN value END) IS NULL
                OR MIN(CASE WHEN value >= q1 - 1.5 * (q3 - q1) THEN value END) > q1 THEN q1
              ELSE MIN(CASE WHEN value >= q1 - 1.5 * (q3 - q1) THEN value END) END AS whisker_low,
         CASE WHEN MAX(CASE WHEN value <= q3 + 1.5 * (q3 - q1) THEN value END) IS NULL
                OR MAX(CASE WHEN value <= q3 + 1.5 * (q3 - q1) THEN value END) < q3 THEN q3
              ELSE MAX(CASE WHEN value <= q3 + 1.5 * (q3 - q1) THEN value END) END AS whisker_high
  FROM long JOIN q USING (column_name) WHERE value IS NOT NULL
  GROUP BY q.column_name, q.q1, q.q2, q.q3)
SELECT w.column_name, q1, q2, q3, whisker_low, whisker_high,
       COUNT(CASE WHEN value < whisker_low THEN 1 END)::BIGINT AS outliers_low,
       COUNT(CASE WHEN value > whisker_high THEN 1 END)::BIGINT AS outliers_high
FROM w JOIN long USING (column_name) WHERE value IS NOT NULL
GROUP BY ALL"""

NUMERIC_HISTOGRAMS_SQL = f"""{_WITH},
long AS (SELECT 'summary' AS frame, * FROM ({_long_sql('s')})
         UNION ALL SELECT 'clean', * FROM ({_long_sql('c')})),
r AS (SELECT frame, column_name, lo, hi, (hi - lo) / 30.0 AS w FROM (
        SELECT frame, column_name,
               CASE WHEN MIN(value) = MAX(value) THEN MIN(value) - 0.5 ELSE MIN(value) END AS lo,
               CASE WHEN MIN(value) = MAX(value) THEN MAX(value) + 0.5 ELSE MAX(value) END AS hi
        FROM long WHERE value IS NOT NULL GROUP BY 1, 2)),
b AS (SELECT frame, column_name, least(floor((value - lo) / w), 29)::INTEGER AS bin, COUNT(*) AS n
      FROM long JOIN r USING (frame, column_name) WHERE value IS NOT NULL GROUP BY 1, 2, 3)
SELECT r.frame, r.column_name, g.bin::INTEGER AS bin, lo + g.bin * w AS lower,
       CASE WHEN g.bin = 29 THEN hi ELSE lo + (g.bin + 1) * w END AS upper,
       COALESCE(b.n, 0)::BIGINT AS count
FROM r CROSS JOIN (SELECT range AS bin FROM range(30)) g
LEFT JOIN b ON b.frame = r.frame AND b.column_name = r.column_name AND b.bin = g.bin"""

_PAIRS = " UNION ALL ".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, {a}::DOUBLE AS x, {b}::DOUBLE AS y FROM c"
    for i, a in enumerate(NUMERIC_COLUMNS) for b in NUMERIC_COLUMNS[i:])

CORRELATION_MATRIX_SQL = f"""{_WITH}, p AS ({_PAIRS}),
u AS (SELECT column_a, column_b,
             CASE WHEN STDDEV_SAMP(x) * STDDEV_SAMP(y) = 0 THEN NULL
                  ELSE COVAR_SAMP(x, y) / (STDDEV_SAMP(x) * STDDEV_SAMP(y)) END AS r
      FROM p WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY 1, 2),
v AS (SELECT column_a, column_b,
             CASE WHEN r IS NULL THEN NULL WHEN column_a = column_b THEN 1.0
                  ELSE greatest(least(r, 1.0), -1.0) END AS r FROM u)
SELECT column_a, column_b, r FROM v
UNION ALL SELECT column_b, column_a, r FROM v WHERE column_a <> column_b"""

NORMALIZE_HEADERS_SQL = """
WITH f AS (
  SELECT file_id, regexp_extract_all(header_line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS fields
  FROM landed_files WHERE header_line IS NOT NULL),
e AS (SELECT file_id, generate_subscripts(fields, 1) AS position, unnest(fields) AS field FROM f),
r AS (SELECT file_id, position::INTEGER AS position,
             CASE WHEN length(field) >= 2 AND starts_with(field, '"') AND ends_with(field, '"')
                  THEN replace(substr(field, 2, length(field) - 2), '""', '"') ELSE field END AS raw_name
      FROM e),
n AS (SELECT *, replace(regexp_replace(raw_name, '^\\s+|\\s+$', '', 'g'), ' ', '_') AS column_name FROM r)
SELECT file_id, position, raw_name, column_name,
       COUNT(*) OVER (PARTITION BY file_id, column_name) > 1 AS collides
FROM n"""
