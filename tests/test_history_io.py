"""Line parsing, quarantine, compaction and export round trips."""

import os

import pytest

from pyspark.sql import functions as F

from orderlens.operators.normalize import normalize_alerts, normalize_orders
from orderlens.plans import history_jobs
from orderlens.sources import tables
from orderlens.sources.history import read_stored_alerts, read_stored_orders

P = "s3a://bucket/orders/year=2026/month=04/day=24/order-1.json"
PA = "s3a://bucket/alerts-bulk/year=2026/month=04/day=24/part-00001.json"

# Made-up raw lines covering the awkward shapes a landing folder can hold.
LINES = [
    (P, '{"orderId":1,"userId":2,"total":"12.345","storedAt":"2026-04-24T10:00:00","createdAt":[2026,4,24,9,0,0,0]}'),
    (P, '[{"orderId":5,"createdAt":[2026,4,24,9,0,0]},{"orderId":"6","createdAt":[2026,4,24,9,0,0]}]'),
    (P, "not json"),
    (P, ""),
    (P, "   "),
    (P, '{"orderId":123456789012345678901,"createdAt":[2026,4,24,9,0,0]}'),
    (P, '{"orderId":7,"createdAt":[2026,2,30,9,0,0]}'),
    (P, '{"orderId":8,"source":"web","note":"x","createdAt":[2026,4,24,9,0,0],"total":1.5}  '),
    (P, '{"orderId":9,"createdAt":[2026,4'),
    (PA, '{"orderId":1,"razones":["Patr\\u00f3n sospechoso","Patrón sospechoso",null],"detectedAt":[2026,4,24,9,5,0,0]}'),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "path string, line string")


def test_export_round_trip(spark, sf001, scratch):
    typed = normalize_orders(tables.order_events(spark, sf001))
    exported = history_jobs.export_order_history(typed, scratch, max_lines=1000)
    days = os.listdir(f"{scratch}/orders/year=2026")
    assert all(d.startswith("month=") and len(d) == len("month=01") for d in days)
    back = normalize_orders(read_stored_orders(spark, f"{scratch}/orders"))
    expected = typed.where(F.col("createdAt").isNotNull())
    assert back.exceptAll(expected).count() == 0
    assert expected.exceptAll(back).count() == 0
    assert exported.count() == expected.count()
    files = spark.read.text(f"{scratch}/orders").groupBy(F.col("_metadata.file_path")).count()
    assert files.agg(F.max("count")).first()[0] <= 1000


def test_export_alerts_keep_folder(spark, sf001, scratch):
    typed = normalize_alerts(tables.alert_events(spark, sf001), keep_folder=True)
    history_jobs.export_alert_history(typed, scratch)
    back = normalize_alerts(read_stored_alerts(spark, f"{scratch}/alerts"), keep_folder=True)
    assert back.exceptAll(typed).count() == 0
    assert typed.exceptAll(back).count() == 0


def test_read_both_layouts(spark, scratch):
    from orderlens.sources.history import read_history_alerts, read_history_orders

    # Made-up events: one per-event file and one bulk chunk, and an alerts history that
    # only has the bulk layout.
    single = f"{scratch}/orders/year=2026/month=04/day=24"
    bulk = f"{scratch}/orders-bulk/year=2026/month=04/day=25"
    alerts = f"{scratch}/alerts-bulk/year=2026/month=04/day=25"
    for folder, lines in [(single, ['{"orderId":1}']), (bulk, ['{"orderId":2}', '{"orderId":3}']), (alerts, ['{"orderId":2}'])]:
        os.makedirs(folder)
        with open(f"{folder}/part-00001.json", "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    orders = sorted((r.orderId, r.day) for r in read_history_orders(spark, scratch).collect())
    assert orders == [(1, 24), (2, 25), (3, 25)]
    assert [(r.orderId, r.day) for r in read_history_alerts(spark, scratch).collect()] == [(2, 25)]


def test_read_several_roots(spark, scratch):
    from orderlens.sources.history import read_stored_orders

    # Made-up events in two sibling roots.
    for root, order_id in [("orders", 1), ("orders-bulk", 2)]:
        folder = f"{scratch}/{root}/year=2026/month=04/day=24"
        os.makedirs(folder)
        with open(f"{folder}/x.json", "w", encoding="utf-8") as f:
            f.write('{"orderId":%d}\n' % order_id)
    got = read_stored_orders(spark, [f"{scratch}/orders", f"{scratch}/orders-bulk"]).collect()
    assert sorted(r.orderId for r in got) == [1, 2]
