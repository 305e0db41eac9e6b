"""Analytics for a food-ordering and delivery service, built on Spark DataFrames.

Subpackages:

- ``sources``: declared schemas, table reading and writing, CSV loading.
- ``functions``: column expressions (clock text, calendar, exact percentages).
- ``operators``: relational building blocks (ranked top-k, NOT IN anti join,
  latest version per key, order-delivery pairs).
- ``plans``: the analyses and data-quality jobs as DataFrame functions.
- ``streaming``: Structured Streaming jobs over the order and delivery feeds.
- ``jobs``: every analysis as ``job(spark, tables_dir) -> DataFrame``.
"""
