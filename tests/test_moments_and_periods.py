"""Orders and buyers as they stood at a moment, unusual hours, compared and erased histories, and reports of any period."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck, norm, rows, sql_rows
from orderlens.operators import point_in_time, seasonal
from orderlens.operators.differences import history_differences
from orderlens.operators.metrics import orders_with_alerts, report_summary
from orderlens.plans import period_reports, table_jobs, upkeep
from orderlens.sources import tables
from orderlens.sources.history import read_stored_alerts, read_stored_orders

JOBS = [
    (table_jobs.alert_order_as_of, point_in_time.ALERT_ORDER_AS_OF_SQL),
    (table_jobs.buyer_history_at_order, point_in_time.BUYER_HISTORY_AT_ORDER_SQL),
    (table_jobs.hourly_volume_anomalies, seasonal.HOURLY_VOLUME_ANOMALIES_SQL),
    (table_jobs.erase_buyers, upkeep.ERASE_BUYERS_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_matches_reference_sql(spark, data_dir, dataset, job, sql):
    base = f"{data_dir}/{dataset}"
    assert_same_rows(rows(job(spark, base)), sql_rows(duck(base), sql))


@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_empty_tables(spark, data_dir, scratch, job, sql):
    for name in ("order_events", "alert_events"):
        spark.read.parquet(f"{data_dir}/odd/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert job(spark, scratch).collect() == []


ORDERS = "orderId long, eventType string, storedAt timestamp, userId long, total decimal(18,2), itemCount int, createdAt timestamp"


def at(spark, rows: list[tuple], schema: str, *times: str):
    """A table whose ``times`` are written as text."""
    texts = schema.replace(" timestamp", " string").replace("decimal(18,2)", "string")
    made = spark.createDataFrame(rows, texts)
    return made.withColumns({t: F.to_timestamp(t) for t in times}).withColumn("total", F.col("total").cast("decimal(18,2)"))


def test_ties_at_the_moment_of_detection(spark):
    orders = at(spark, [(1, "CREATED", "2026-01-01 10:00:00", 5, "1", 1, "2026-01-01 10:00:00"), (1, "UPDATED", "2026-01-03 09:30:00", 5, "2", 1, None)], ORDERS, "storedAt", "createdAt")
    times = ["2026-01-01 09:59:59", "2026-01-01 10:00:00", "2026-01-03 09:00:00", "2026-01-03 09:30:00", "2026-02-01 00:00:00", None]
    alerts = at(spark, [(1, 5, t, "9") for t in times], "orderId long, userId long, detectedAt timestamp, total decimal(18,2)", "detectedAt")
    found = point_in_time.alert_order_as_of(orders, alerts).orderBy(F.col("detectedAt").asc_nulls_last()).collect()
    assert [r.version for r in found] == [None, 1, 1, 2, 2, None]


def test_surges_and_outages_are_found(spark):
    hours = spark.range(10 * 168).select(F.col("id").alias("hour"), F.when(F.col("id") == 500, 90).when(F.col("id") == 900, 0).otherwise(20 + F.col("id") % 3).alias("n"))
    orders = hours.select(F.timestamp_micros((F.col("hour") + 490_000) * 3_600_000_000).alias("createdAt"), F.lit(1).alias("total"), F.explode(F.array_repeat(F.lit(1), F.col("n").cast("int"))))
    found = seasonal.hourly_volume_anomalies(orders).where("anomaly IS NOT NULL").orderBy("hour")
    assert [(r.anomaly, r.orders, r.hour) for r in found.select("anomaly", "orders", (F.unix_seconds("hour") / 3600 - 490_000).alias("hour")).collect()] == [("high", 90, 500), ("low", 0, 900)]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_differences_equal_a_multiset_comparison(spark, data_dir, dataset):
    original = tables.order_events(spark, f"{data_dir}/{dataset}")
    copy = original.where("orderId IS NULL OR orderId % 90 <> 0").union(original.where("orderId % 70 = 3")).withColumn("itemCount", F.expr("if(orderId % 80 = 1, null, itemCount)"))
    sides = [Counter(tuple(norm(v) for v in r) for r in side.collect()) for side in (original, copy)]
    want = Counter((*row, sides[0][row], sides[1][row]) for row in {*sides[0], *sides[1]} if sides[0][row] != sides[1][row])
    assert want and Counter(tuple(norm(v) for v in r) for r in history_differences(original, copy).collect()) == want
    assert Counter((*r[:-2], r[-1], r[-2]) for r in want) == Counter(tuple(norm(v) for v in r) for r in history_differences(copy, original).collect())
    assert history_differences(original, original.repartition(3)).count() == 0


def test_erased_buyers_are_gone_from_the_written_histories(spark, sf001, scratch):
    once = upkeep.erase_buyers(tables.order_events(spark, sf001), tables.alert_events(spark, sf001), [777, 1000], f"{scratch}/once")
    orders, alerts = read_stored_orders(spark, f"{scratch}/once/orders"), read_stored_alerts(spark, f"{scratch}/once/alerts")
    assert orders.count() + alerts.count() == once.count() < tables.order_events(spark, sf001).count() + tables.alert_events(spark, sf001).count()
    assert orders.where("userId IN (777, 1000)").count() == 0
    assert upkeep.erase_buyers(orders, alerts, [777, 1000], f"{scratch}/twice").count() == once.count()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_reports_of_periods(spark, data_dir, dataset, scratch):
    orders, alerts = (read(spark, f"{data_dir}/{dataset}") for read in (tables.order_events, tables.alert_events))
    period_reports.write_day_summaries(orders, alerts, f"{scratch}/days")
    found = period_reports.report_for_periods(spark, f"{scratch}/days", [7, 40]).orderBy("lastDay", "days").collect()
    assert len({(r.lastDay, r.days) for r in found}) == len(found) > 10
    for row in found[:: len(found) // 5]:
        day = F.try_to_date(F.format_string("%04d-%02d-%02d", "year", "month", "day"))
        inside = (day <= F.lit(row.lastDay)) & (day > F.date_sub(F.lit(row.lastDay), row.days))
        exact, alerted = report_summary(orders.where(inside), alerts.where(inside)).first(), orders_with_alerts(alerts.where(inside)).first()[0]
        assert (row.totalOrders, row.totalAlerts, row.averageOrderTotal, row.averageItemCount) == (exact[0], exact[1], exact[3], exact[4])
        assert abs(row.ordersWithAlerts - alerted) <= max(1, 0.02 * alerted)


def test_orders_are_not_regrouped_after_their_history_is_counted(spark, sf001, capsys):
    table_jobs.buyer_history_at_order(spark, sf001).explain()
    plan = capsys.readouterr().out
    # Only the events of an order and its alerts are brought together, for the orders and for the hours of each buyer.
    assert plan.count("Exchange hashpartitioning(orderId") == 4
