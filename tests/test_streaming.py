"""Streaming jobs give the batch answer whatever the batch sizes, and survive restarts."""

from pyspark.sql import functions as F

from helpers import assert_same_rows, rows
from orderlens.operators import metrics, reasons
from orderlens.operators.normalize import normalize_orders
from orderlens.sources import tables
from orderlens.streaming import jobs


def _land(df, path, parts):
    df.repartition(parts).write.mode("append").parquet(path)


def test_restart_continues(spark, sf001, scratch):
    alerts = tables.alert_events(spark, sf001)
    first, second = alerts.randomSplit([0.5, 0.5], seed=11)
    land = f"{scratch}/land"
    _land(first, land, 3)
    stream = jobs.read_stream(spark, land, alerts.schema, max_files_per_trigger=1)
    jobs.run_alerts_per_user(spark, stream, f"{scratch}/users", f"{scratch}/ck-users")
    _land(second, land, 3)
    stream = jobs.read_stream(spark, land, alerts.schema, max_files_per_trigger=2)
    got = jobs.run_alerts_per_user(spark, stream, f"{scratch}/users", f"{scratch}/ck-users")
    assert_same_rows(rows(got), rows(metrics.alerts_per_user(alerts)))
    got = jobs.run_reason_frequency(spark, jobs.read_stream(spark, land, alerts.schema), f"{scratch}/r", f"{scratch}/ck-r")
    assert_same_rows(rows(got), rows(reasons.alert_reason_frequency(alerts)))


def test_summary_and_dedup(spark, sf001, scratch):
    orders = tables.order_events(spark, sf001)
    alerts = tables.alert_events(spark, sf001)
    _land(orders, f"{scratch}/o", 4)
    _land(alerts, f"{scratch}/a", 4)
    o = jobs.read_stream(spark, f"{scratch}/o", orders.schema, max_files_per_trigger=1)
    a = jobs.read_stream(spark, f"{scratch}/a", alerts.schema, max_files_per_trigger=1)
    got = jobs.run_report_summary(spark, o, a, f"{scratch}/s", f"{scratch}/ck-s")
    assert_same_rows(rows(got), rows(metrics.report_summary(orders, alerts)))
    # Land the same rows again: nothing new passes the de-duplication.
    o = jobs.read_stream(spark, f"{scratch}/o", orders.schema, max_files_per_trigger=2)
    first = jobs.run_dedup_order_events(spark, o, f"{scratch}/d", f"{scratch}/ck-d").count()
    _land(orders, f"{scratch}/o", 2)
    o = jobs.read_stream(spark, f"{scratch}/o", orders.schema, max_files_per_trigger=2)
    again = jobs.run_dedup_order_events(spark, o, f"{scratch}/d", f"{scratch}/ck-d")
    assert again.count() == first == orders.distinct().count()
    expected = normalize_orders(orders.distinct(), keep_folder=True)
    assert again.exceptAll(expected).count() == 0


def test_windows_with_and_without_lateness(spark, sf001, scratch):
    from helpers import duck, sql_rows
    from orderlens.functions.timestamps import decode_time_parts_sql

    alerts = tables.alert_events(spark, sf001)
    _land(alerts, f"{scratch}/a", 3)
    detected = decode_time_parts_sql("detectedAt")
    want = sql_rows(duck(sf001), (
        "SELECT date_trunc('hour', ts), date_trunc('hour', ts) + INTERVAL 1 HOUR, count(*), count(DISTINCT orderId) "
        f"FROM (SELECT {detected} AS ts, orderId FROM alert_events) WHERE ts IS NOT NULL GROUP BY 1"
    ))
    exact = jobs.run_hourly_alert_windows(
        spark, jobs.read_stream(spark, f"{scratch}/a", alerts.schema, max_files_per_trigger=1),
        f"{scratch}/w1", f"{scratch}/ck-w1",
    )
    assert_same_rows(rows(exact), want)
    # All rows arrive in one batch, so a lateness bound drops nothing here.
    bounded = jobs.run_hourly_alert_windows(
        spark, jobs.read_stream(spark, f"{scratch}/a", alerts.schema), f"{scratch}/w2", f"{scratch}/ck-w2",
        lateness="3 days",
    )
    assert_same_rows(rows(bounded), want)


def test_dedup_within_lateness(spark, sf001, scratch):
    orders = tables.order_events(spark, sf001).where("storedAt IS NOT NULL")
    _land(orders, f"{scratch}/o", 2)
    got = jobs.run_dedup_order_events(
        spark, jobs.read_stream(spark, f"{scratch}/o", orders.schema), f"{scratch}/d", f"{scratch}/ck", lateness="30 days"
    )
    assert got.count() == orders.distinct().count()


def test_update_log_snapshots(spark, scratch):
    from orderlens.streaming.sinks import KeyedUpdateLog

    log = KeyedUpdateLog(f"{scratch}/log", ["k"])
    log.write_batch(spark.createDataFrame([(1, 10), (2, 20), (None, 5)], "k int, v int"), 0)
    log.write_batch(spark.createDataFrame([(1, 11)], "k int, v int"), 1)
    log.compact(spark)
    log.write_batch(spark.createDataFrame([(2, 22), (3, 30)], "k int, v int"), 2)
    assert sorted(tuple(r) for r in log.current(spark).collect() if r.k is not None) == [(1, 11), (2, 22), (3, 30)]
    assert [r.v for r in log.current(spark).collect() if r.k is None] == [5]


def test_join_across_batches(spark, sf001, scratch):
    from helpers import duck, sql_rows
    from orderlens.functions.timestamps import decode_time_parts_sql

    orders = tables.order_events(spark, sf001)
    alerts = tables.alert_events(spark, sf001)
    # Land both histories month by month, the newest early, so most rows arrive long after newer ones.
    for month in (4, 1, 5, 3, 2):
        _land(orders.where(F.col("month") == month), f"{scratch}/o", 1)
        _land(alerts.where(F.col("month") == month), f"{scratch}/a", 1)
    o = jobs.read_stream(spark, f"{scratch}/o", orders.schema, max_files_per_trigger=1)
    a = jobs.read_stream(spark, f"{scratch}/a", alerts.schema, max_files_per_trigger=1)
    got = jobs.run_alert_order_join(spark, o, a, f"{scratch}/j", f"{scratch}/ck")
    detected, created = decode_time_parts_sql("detectedAt"), decode_time_parts_sql("createdAt")
    want = sql_rows(duck(sf001), (
        "SELECT a.orderId, a.userId, o.createdAt, a.detectedAt, o.total, a.razones FROM "
        f"(SELECT orderId, userId, {detected} AS detectedAt, razones FROM alert_events WHERE orderId IS NOT NULL) a "
        f"JOIN (SELECT orderId, total, {created} AS createdAt FROM order_events "
        " WHERE eventType = 'CREATED' AND orderId IS NOT NULL) o ON a.orderId = o.orderId "
        "AND a.detectedAt >= o.createdAt AND a.detectedAt <= o.createdAt + INTERVAL 1 DAY"
    ))
    assert_same_rows(rows(got), want)
