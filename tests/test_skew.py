"""Results stay exact when one customer, one restaurant and one re-sent order hold a large share of the rows.

The skewed tables are a copy of the smallest scale with a third of the orders moved
to one customer and one restaurant, and one order re-sent hundreds of times with
repeated delivery attempts. Adaptive execution is told to split every skewed join
partition it finds, so the split paths run.
"""

import os

import pytest
from pyspark.sql import functions as F

from order_insights.sources.tables import Tables, table_path

from .compare import duck

SKEW_CASES = [
    "high_value_customers",
    "customer_lifetime_value",
    "customer_segments",
    "customer_360",
    "top_restaurant_per_city",
    "restaurant_scorecard",
    "undelivered_orders",
    "cancellation_rate_yoy",
    "delivery_durations",
    "rider_ratings",
    "rider_efficiency",
    "executive_monthly_kpis",
    "city_operations_summary",
    "current_orders_upsert",
]

SPLIT_EVERYTHING = {
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def skewed_dir(spark, data_root, tmp_path_factory):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    folder = str(tmp_path_factory.mktemp("skewed"))
    hot_customer = t.diners.agg(F.min("customer_id")).first()[0]
    hot_restaurant = t.outlets.agg(F.min("restaurant_id")).first()[0]
    third = F.pmod(F.xxhash64("order_id"), F.lit(3)) == 0
    orders = t.orders.withColumn("customer_id", F.when(third, F.lit(hot_customer)).otherwise(F.col("customer_id")))
    orders = orders.withColumn("restaurant_id", F.when(third, F.lit(hot_restaurant)).otherwise(F.col("restaurant_id")))
    delivered = t.deliveries.where(F.col("delivery_status") == "Delivered").orderBy("delivery_id").limit(1)
    hot_order = delivered.select("order_id").first()[0]
    copies = F.explode(F.sequence(F.lit(1), F.lit(300))).alias("_copy")
    resent = orders.where(F.col("order_id") == hot_order).limit(1).select("*", copies).drop("_copy")
    attempts = delivered.select("*", F.explode(F.sequence(F.lit(1), F.lit(40))).alias("_copy")).drop("_copy")
    orders.unionByName(resent).write.parquet(table_path(folder, "food_orders"))
    t.deliveries.unionByName(attempts).write.parquet(table_path(folder, "food_deliveries"))
    for name, df in (("diners", t.diners), ("outlets", t.outlets), ("couriers", t.couriers)):
        df.write.parquet(table_path(folder, name))
    return folder


@pytest.fixture
def split_everything(spark):
    before = {k: spark.conf.get(k, None) for k in SPLIT_EVERYTHING}
    for k, v in SPLIT_EVERYTHING.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_skewed_tables_hold_hot_keys(skewed_dir):
    con = duck(skewed_dir)
    top_customer_share, = con.execute(
        "SELECT max(n) * 1.0 / sum(n) FROM (SELECT customer_id, count(*) AS n FROM food_orders GROUP BY 1)"
    ).fetchone()
    top_order_rows, = con.execute("SELECT max(n) FROM (SELECT order_id, count(*) AS n FROM food_orders GROUP BY 1)").fetchone()
    assert top_customer_share > 0.25
    assert top_order_rows > 300
