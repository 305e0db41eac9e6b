"""How long customers keep ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_index


def customer_survival(orders: DataFrame, silent_months: int = 12) -> DataFrame:
    """Estimated share of customers who order again after month ``n`` since their first (the product-limit estimate).

    A customer without an order in the last ``silent_months`` has stopped. The others may go on for longer than can be
    seen yet, so they count up to the cut-off only and as censored, not as stopped.
    """
    months = orders.where("customer_id is not null").select("customer_id", month_index("order_date").alias("month")).where("month is not null")
    spans = months.groupBy("customer_id").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    cut_off = spans.select(F.max("last") - silent_months).scalar()
    judged = spans.withColumn("cut_off", cut_off).where("first <= cut_off")
    stopped = F.col("last") <= F.col("cut_off")
    ends = judged.select((F.least("last", "cut_off") - F.col("first")).alias("n"), stopped.alias("stopped"))
    counts = ends.groupBy("n").agg(F.count_if("stopped").alias("stopped"), F.count_if(~F.col("stopped")).alias("censored"))

    # From here on there is one row for each month.
    every = counts.agg(F.max("n").alias("longest")).where("longest is not null").select(F.explode(F.sequence(F.lit(0), "longest")).alias("n"))
    table = every.join(counts, "n", "left").na.fill(0)
    at_risk = F.sum(F.col("stopped") + F.col("censored")).over(Window.orderBy(F.desc("n")))
    share = F.product(1 - F.col("stopped") / F.col("at_risk")).over(Window.orderBy("n"))
    return table.withColumn("at_risk", at_risk).select("n", "at_risk", "stopped", "censored", share.alias("surviving_share"))


# Reference SQL (DuckDB) over the raw tables, with default parameters.

CUSTOMER_SURVIVAL_SQL = """
WITH c AS (
  SELECT customer_id, min(year(order_date) * 12 + month(order_date)) AS f, max(year(order_date) * 12 + month(order_date)) AS l
  FROM food_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1),
k AS (SELECT f, l, (SELECT max(l) - 12 FROM c) AS cut FROM c),
e AS (SELECT CASE WHEN l <= cut THEN l - f ELSE cut - f END AS n, l <= cut AS stopped FROM k WHERE f <= cut),
m AS (SELECT unnest(generate_series(0, (SELECT max(n) FROM e))) AS n),
t AS (
  SELECT m.n, (SELECT count(*) FROM e WHERE e.n >= m.n) AS at_risk, (SELECT count(*) FROM e WHERE e.n = m.n AND stopped) AS stopped,
    (SELECT count(*) FROM e WHERE e.n = m.n AND NOT stopped) AS censored FROM m)
SELECT CAST(n AS INTEGER) AS n, at_risk, stopped, censored, product(1 - stopped / at_risk) OVER (ORDER BY n) AS surviving_share FROM t
"""
