"""Learned models judged on held-out data."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from order_insights import jobs
from order_insights.sources.tables import Tables


def test_churn_model_beats_chance_on_held_out(spark, data_root):
    scored = jobs.churn_propensity_model(spark, os.path.join(data_root, "sf0.01"))
    row = scored.agg(F.first("holdout_auc").alias("auc"), F.count_if("held_out").alias("n"), F.count("*").alias("all")).first()
    assert row.auc > 0.6
    assert 0 < row.n < row.all
    probs = scored.agg(F.min("churn_probability"), F.max("churn_probability")).first()
    assert 0.0 <= probs[0] <= probs[1] <= 1.0


def test_delivery_model_beats_the_mean_on_held_out(spark, data_root):
    scored = jobs.delivery_time_model(spark, os.path.join(data_root, "sf0.01"))
    stats = scored.agg(
        F.first("holdout_rmse").alias("rmse"), F.stddev_pop("actual_minutes").alias("sd"), F.count("*").alias("n")
    ).first()
    assert stats.n > 0
    assert stats.rmse < stats.sd


def test_forecast_covers_four_weeks_per_city(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    fc = jobs.order_volume_forecast(spark, d)
    per_city = fc.groupBy("city").agg(F.count("*").alias("n"), F.min("predicted_orders").alias("lo")).collect()
    assert per_city and all(r.n == 28 and r.lo >= 0 for r in per_city)
    last = Tables(spark, d).orders.agg(F.max("order_date")).first()[0]
    assert fc.agg(F.min("forecast_date")).first()[0] > last
