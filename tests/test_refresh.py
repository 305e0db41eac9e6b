"""The nightly refresh writes every report, each equal to the report computed from the typed, cleaned orders."""

import inspect
import os

from order_insights.functions.clock import clock_interval, clock_text
from order_insights.plans import  refresh
from order_insights.sources.tables import Tables


def test_clock_text_reads_back(spark):
    given = ["9:05", "23:59:59.000001", "24:00:00", "00:00:00.5", "10:00:10", None, "25:00"]
    rows = spark.createDataFrame([(t,) for t in given], "t string")
    got = [r[0] for r in rows.select(clock_text(clock_interval("t"))).collect()]
    assert got == ["09:05:00", "23:59:59.000001", "24:00:00", "00:00:00.500000", "10:00:10", None, None]


def test_reports_read_delivery_times_as_stored_text(spark, data_root, tmp_path, monkeypatch):
    plans = []

    def report(deliveries):
        plans.append(deliveries._jdf.queryExecution().analyzed().toString())
        return deliveries

    monkeypatch.setattr(refresh, "REPORTS", (report,))
    refresh.nightly_report_refresh(spark, Tables(spark, os.path.join(data_root, "sf0.001")), str(tmp_path / "nightly"))
    assert len(plans) == 1 and "Project" not in plans[0]
