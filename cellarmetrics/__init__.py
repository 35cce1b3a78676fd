"""Procurement and vendor-performance analytics on Spark.

The package turns raw purchase, price-list, sales and invoice lines of a
wine and spirits retailer into a vendor-by-product summary (profit, margin,
stock turnover) and answers the business questions asked of it: promotion
candidates, purchase concentration, bulk pricing, capital locked in unsold
stock and margin differences between strong and weak sellers.

Layout:

* ``functions`` - column expressions: lenient casts, exact rounding,
  dollar labels, Student-t helpers.
* ``sources`` - raw table readers, CSV landing-folder ingestion and export.
* ``operators`` - DataFrame -> DataFrame building blocks (validation,
  summary, data-quality checks, reports, quantiles, profiling, inference).
* ``plans`` - end-to-end jobs that read tables from a folder and return or
  store results.
* ``streaming`` - Structured Streaming versions of the summary jobs.
"""

__version__ = "0.1.0"
