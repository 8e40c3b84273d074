"""Synthetic histories: effective settings, distributions, reproducibility, rule tags."""

import datetime as dt
import math

from pyspark.sql import functions as F

from orderlens.operators import synthetic
from orderlens.operators.reasons import rule_reasons
from orderlens.plans import history_jobs
from orderlens.schemas import AMOUNT_REASON, ITEMS_REASON, PATTERN_REASON
from orderlens.sources.history import read_stored_alerts, read_stored_orders

SETTINGS = "setting_id bigint, orders_count bigint, user_count bigint, alert_rate double, seed bigint, " \
           "base_date date, days_span int, chunk_size int"
BASE = dt.date(2026, 4, 24)


def _settings(spark, rows):
    return spark.createDataFrame(rows, SETTINGS)


def test_effective_settings(spark):
    df = _settings(spark, [
        (1, None, None, None, None, BASE, None, None),
        (2, 0, -5, 1.5, 7, BASE, 0, -1),
        (3, 10, 10, 0.123456, 7, BASE, 3, 2),
        (4, 10, 10, -0.2, 7, BASE, 3, 2),
    ])
    got = {r.setting_id: r for r in synthetic.effective_settings(df).collect()}
    assert (got[1].n, got[1].users, got[1].rate, got[1].seed, got[1].span, got[1].chunk) == (10000, 100, 0.05, 42, 30, 5000)
    assert (got[2].n, got[2].users, got[2].rate, got[2].span, got[2].chunk) == (1, 1, 1.0, 1, 1)
    assert got[3].rate == 0.1235 and got[4].rate == 0.0


def test_distributions(spark):
    n = 20000
    orders = synthetic.generate_orders(_settings(spark, [(1, n, 100, 0.05, 42, BASE, 30, 5000)]))
    stats = orders.agg(
        F.count("*").alias("n"), F.countDistinct("orderId").alias("ids"), F.min("orderId").alias("lo"),
        F.max("orderId").alias("hi"), F.min("userId").alias("ulo"), F.max("userId").alias("uhi"),
        F.avg("total").alias("mean"), F.min("total").alias("tmin"), F.max("total").alias("tmax"),
        F.avg((F.col("total") > 500).cast("double")).alias("high"), F.avg("itemCount").alias("items"),
        F.min("itemCount").alias("imin"), F.max("itemCount").alias("imax"),
        F.avg((F.col("itemCount") >= 8).cast("double")).alias("many"),
        F.min(F.to_date("createdAt")).alias("first"), F.max(F.to_date("createdAt")).alias("last"),
        F.min(F.unix_timestamp("storedAt") - F.floor(F.unix_micros("createdAt") / 1e6)).alias("lag_lo"),
        F.max(F.unix_timestamp("storedAt") - F.floor(F.unix_micros("createdAt") / 1e6)).alias("lag_hi"),
    ).first()
    assert (stats.n, stats.ids, stats.lo, stats.hi) == (n, n, 1, n)
    assert 1 <= stats.ulo and stats.uhi <= 100
    assert 15 <= float(stats.tmin) and float(stats.tmax) <= 1300
    # Standard deviation of the amount: sqrt(E[x^2] - mean^2) is about 300.
    assert abs(float(stats.mean) - 257.5) < 5 * 320 / math.sqrt(n)
    assert abs(stats.high - 0.1315) < 5 * math.sqrt(0.1315 * 0.8685 / n)
    assert abs(stats.items - 3.625) < 5 * 3.2 / math.sqrt(n)
    assert (stats.imin, stats.imax) == (1, 20)
    assert abs(stats.many - 0.10) < 5 * math.sqrt(0.09 / n)
    assert (stats.first, stats.last) == (dt.date(2026, 3, 26), BASE)
    assert stats.lag_lo >= 0 and stats.lag_hi <= 299


def test_same_rows_for_any_layout(spark):
    settings = _settings(spark, [(1, 3000, 50, 0.1, 9, BASE, 7, 100)])
    a = synthetic.generate_orders(settings, block_size=100)
    b = synthetic.generate_orders(settings.repartition(3), block_size=1000)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    alerts_a = synthetic.derive_alerts(a, F.col("rate"), F.col("seed"))
    alerts_b = synthetic.derive_alerts(b.repartition(5), F.col("rate"), F.col("seed"))
    assert alerts_a.exceptAll(alerts_b).count() == 0


def test_alert_rates_and_filing(spark):
    for rate, check in [(0.0, lambda k, n: k == 0), (1.0, lambda k, n: k == n)]:
        orders = synthetic.generate_orders(_settings(spark, [(1, 2000, 20, rate, 3, BASE, 5, 100)]))
        assert check(synthetic.derive_alerts(orders, F.col("rate"), F.col("seed")).count(), 2000)
    # Made-up order created one second before midnight: its alert is filed under the
    # creation day even when it is detected after midnight.
    late = spark.createDataFrame(
        [(i, 1, None, 1, dt.datetime(2026, 4, 24, 23, 59, 59)) for i in range(1, 400)],
        "orderId bigint, userId bigint, total decimal(18,2), itemCount int, createdAt timestamp",
    )
    alerts = synthetic.derive_alerts(late, 1.0, 5).collect()
    assert len(alerts) == 399
    assert {(a.year, a.month, a.day) for a in alerts} == {(2026, 4, 24)}
    assert any(a.detectedAt.date() == dt.date(2026, 4, 25) for a in alerts)
    for a in alerts:
        lag = (a.detectedAt - dt.datetime(2026, 4, 24, 23, 59, 59)).total_seconds()
        assert 0 <= lag <= 599
        stored = (a.storedAt - a.detectedAt.replace(microsecond=0)).total_seconds()
        assert 0 <= stored <= 59


def test_rule_boundaries(spark):
    rows = [("500.00", 7, 0.9), ("500.01", 7, 0.9), ("1.00", 8, 0.9), ("600.00", 9, 0.1), (None, None, 0.9), ("10", 1, 0.1)]
    df = spark.createDataFrame(rows, "total string, items int, draw double")
    got = [r.r for r in df.select(
        rule_reasons(F.col("total").cast("decimal(18,2)"), F.col("items"), F.col("draw")).alias("r")
    ).collect()]
    assert got == [
        [PATTERN_REASON],
        [AMOUNT_REASON],
        [ITEMS_REASON],
        [AMOUNT_REASON, ITEMS_REASON, PATTERN_REASON],
        [PATTERN_REASON],
        [PATTERN_REASON],
    ]


def test_history_written_and_read_back(spark, scratch):
    settings = _settings(spark, [(1, 3000, 30, 0.2, 4, BASE, 5, 250)])
    orders_written, alerts_written, effective = history_jobs.write_generated_history(spark, settings, scratch)
    assert orders_written == 3000 and effective["chunk"] == 250
    lines = spark.read.text(f"{scratch}/orders-bulk").groupBy(F.col("_metadata.file_path")).count()
    assert lines.agg(F.max("count")).first()[0] <= 250
    generated = synthetic.order_events(synthetic.generate_orders(settings))
    back = read_stored_orders(spark, f"{scratch}/orders-bulk")
    from orderlens.operators.normalize import normalize_orders

    typed_back = normalize_orders(back)
    assert typed_back.exceptAll(generated).count() == 0 and generated.exceptAll(typed_back).count() == 0
    alerts = read_stored_alerts(spark, f"{scratch}/alerts-bulk")
    assert alerts.count() == alerts_written
    assert abs(alerts_written - 600) < 5 * math.sqrt(3000 * 0.2 * 0.8)


def test_command_line_arguments():
    from orderlens.plans.generate import parse_arguments

    settings, output = parse_arguments(["--ordersCount=abc", "--alertRate=0.3", "--baseDate=2026-04-24", "--outputBasePath=x"])
    assert settings["orders_count"] == 10000 and settings["alert_rate"] == 0.3 and output == "x"
    assert settings["base_date"] == BASE
    import pytest

    with pytest.raises(ValueError):
        parse_arguments(["--ordersCount=5"])


def test_generate_and_report(spark, scratch):
    settings = _settings(spark, [
        (1, 4000, 40, 0.1, 5, BASE, 10, 700),
        (2, 3000, 30, 0.0, 6, BASE, 3, 10000),
        (3, 2000, 20, 1.0, 7, BASE, 2, 300),
    ])
    got = {r.setting_id: r for r in history_jobs.generate_and_report(spark, settings, scratch, parallel=2).collect()}
    counts = {r.setting_id: r for r in history_jobs.synthetic_history(spark, settings, f"{scratch}/again").collect()}
    for sid, n in [(1, 4000), (2, 3000), (3, 2000)]:
        row = got[sid]
        assert row.totalOrders == n == counts[sid].ordersWritten
        assert row.totalAlerts == counts[sid].alertsWritten
        assert row.percentageOrdersWithAlerts == round(100 * row.totalAlerts / n, 2)
        assert abs(row.averageOrderTotal - 257.5) < 5 * 320 / math.sqrt(n)
        assert abs(row.averageItemCount - 3.625) < 5 * 3.2 / math.sqrt(n)
    assert got[2].totalAlerts == 0 and got[3].totalAlerts == 2000
    assert abs(got[1].totalAlerts - 400) < 5 * math.sqrt(4000 * 0.1 * 0.9)
    for folder in ["batch-report-json", "batch-report-csv", "top-users-by-alerts", "highest-order-totals",
                   "alert-reason-frequency"]:
        assert spark.read.text(f"{scratch}/setting=1/reports/{folder}").count() >= 1
