"""caskflow: vendor-performance analytics for a wine-and-spirits retailer on Spark.

The package turns four raw procurement tables (a supplier price list, purchase-order
lines, store sales lines and vendor invoices) into a cleaned vendor-by-brand summary
with profit, margin and turnover figures, and answers procurement questions over it.
Every operator takes and returns Spark DataFrames, so the work runs distributed.

Sub-packages:

- ``sources``   readers, CSV ingestion, JDBC transfer, clustered layout and sinks
- ``functions`` column expressions: text cleaning, guarded ratios, labels, t distribution
- ``operators`` generic distributed operators: quantiles, ranking, profiling, inference
- ``plans``     the summary builds and the business and data-quality queries
- ``streaming`` Structured Streaming jobs and incremental summary maintenance
"""

__version__ = "0.1.0"
