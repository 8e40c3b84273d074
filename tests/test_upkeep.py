"""Consolidated and refiled histories, and the summaries of past days."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import duck, norm
from orderlens.operators.backfill import DAILY_REPORT_SUMMARIES_SQL, daily_report_summaries
from orderlens.operators.metrics import report_summary
from orderlens.operators.normalize import normalize_orders
from orderlens.plans import upkeep
from orderlens.sources import sinks, tables
from orderlens.sources.history import read_stored_alerts, read_stored_orders
from orderlens.sources.sinks import spread_by_day, write_csv_report, write_day_partitioned_lines
from orderlens.sources.workspace import stored

STORED = "eventType string, storedAt timestamp, orderId long, userId long, total decimal(18,2)"
DAY = "year int, month int, day int"


def rows(found) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in found)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_daily_summaries(spark, data_dir, dataset, scratch):
    base = f"{data_dir}/{dataset}"
    orders, alerts = tables.order_events(spark, base), tables.alert_events(spark, base)
    found = daily_report_summaries(orders, alerts)
    assert rows(found.collect()) == rows(duck(base).execute(DAILY_REPORT_SUMMARIES_SQL).fetchall())
    last = found.orderBy(F.desc("year"), F.desc("month"), F.desc("day")).first()
    assert tuple(last)[3:] == tuple(report_summary(orders, alerts).first())
    for _ in range(2):  # a rerun replaces the folder
        write_csv_report(found, f"{scratch}/daily")
    assert spark.read.csv(f"{scratch}/daily", header=True).count() == found.count()


def test_daily_summaries_of_one_history(spark, sf001):
    orders, alerts = tables.order_events(spark, sf001), tables.alert_events(spark, sf001)
    only_alerts = daily_report_summaries(orders.limit(0), alerts).collect()
    assert only_alerts and {tuple(r)[3::2] for r in only_alerts} == {(0, 0.0, 0.0)}
    assert daily_report_summaries(orders.limit(0), alerts.limit(0)).collect() == []


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_repaired_folders(spark, data_dir, dataset, scratch):
    base = f"{data_dir}/{dataset}"
    found = upkeep.repair_day_folders(tables.order_events(spark, base), tables.alert_events(spark, base), scratch)
    assert rows(found.collect()) == rows(duck(base).execute(upkeep.DUE_FOLDERS_SQL).fetchall())
    assert found.where("moved").count() > 0
    orders, alerts = read_stored_orders(spark, f"{scratch}/orders"), read_stored_alerts(spark, f"{scratch}/alerts")
    again = upkeep.with_due_folders(orders, alerts)
    assert again.where("moved").count() == 0
    assert rows(again.drop("moved").collect()) == rows(found.drop("moved").collect())


def test_copies_of_a_line_are_spread_and_kept(spark, scratch):
    lines = spark.range(1000).selectExpr("'2026' AS year", "'04' AS month", "'24' AS day", "if(id < 900, 'same', concat('line ', id)) AS line")
    write_day_partitioned_lines(lines, scratch, max_lines=100)
    written = spark.read.text(scratch).select("value", F.col("_metadata.file_path").alias("file"))
    assert written.select("value").exceptAll(lines.select("line")).count() == 0 == lines.select("line").exceptAll(written.select("value")).count()
    assert written.where("value = 'same'").select("file").distinct().count() >= 9
    assert written.groupBy("file").count().agg(F.max("count")).first()[0] <= 100


def test_lines_are_shuffled_once_and_never_grouped(spark, capsys):
    lines = spark.range(1000).selectExpr("'2026' AS year", "id % 3 AS month", "'24' AS day", "concat('line ', id) AS line")
    spread = spread_by_day(lines, ["year", "month", "day"], 100)
    assert spread.exceptAll(lines).count() == 0 == lines.exceptAll(spread).count()
    capsys.readouterr()
    spread.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 2  # the lines, and the sizes of the days
    assert not any("Aggregate" in step and "line" in step for step in plan.splitlines())


def test_histories_are_not_shuffled_to_erase_few_buyers(spark, capsys, monkeypatch, scratch):
    orders = spark.createDataFrame([("CREATED", None, k, k % 50, None, 1, None, 2026, 4, 24) for k in range(500)], f"{STORED}, itemCount int, createdAt array<int>, {DAY}")
    alerts = spark.createDataFrame([("ALERT", None, k, None, None, [], None, 2026, 4, 24) for k in (7, 8, None)], f"{STORED}, razones array<string>, detectedAt array<int>, {DAY}")
    plans = []

    def explained(df):
        capsys.readouterr()
        df.explain()
        plans.append(capsys.readouterr().out)
        return stored(df)

    monkeypatch.setattr(upkeep, "stored", explained)
    kept = upkeep.erase_buyers(orders, alerts, [7], scratch)
    assert kept.count() == 490 + 2 and kept.where("orderId % 50 = 7").count() == 0
    assert "BroadcastHashJoin" in plans[-1] and "Exchange hashpartitioning" not in plans[-1]


def test_tasks_that_write_days_get_a_bounded_number_of_lines(spark, monkeypatch):
    monkeypatch.setattr(sinks, "LINES_PER_TASK", 200)
    lines = spark.range(4000).selectExpr("'2026' AS year", "'04' AS month", "'24' AS day", "concat('line ', id) AS line")
    sizes = spread_by_day(lines, ["year", "month", "day"], 10).groupBy(F.spark_partition_id()).count().agg(F.sum("count"), F.max("count")).first()
    assert sizes[0] == 4000 and sizes[1] <= 400


def test_orders_are_dated_in_tasks_of_bounded_size(spark, sf001, monkeypatch, capsys):
    monkeypatch.setattr(sinks, "LINES_PER_TASK", 1000)
    orders, alerts = tables.order_events(spark, sf001), tables.alert_events(spark, sf001)
    tasks = -(-(orders.count() + alerts.count()) // 1000)
    capsys.readouterr()
    upkeep.with_due_folders(orders, alerts).explain()
    plan = capsys.readouterr().out
    assert plan.count(f", {tasks}), REPARTITION_BY_NUM") == 2 == plan.count("Exchange hashpartitioning")
