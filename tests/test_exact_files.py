"""Lines that are nearly right, and reports that hold exactly their rows; all rows are made up."""

import datetime as dt

from orderlens.plans import upsert
from orderlens.sources import sinks

FOLDER = "file:/x/orders/year=2026/month=02/day=03/a.json"


def test_csv_report_holds_its_rows(spark, scratch):
    rows = [(" outer spaces ", dt.datetime(2026, 2, 3, 4, 5, 6, 692151)), ("x", None)]
    kind = "razon string, createdAt timestamp"
    sinks.write_csv_report(spark.createDataFrame(rows, kind), f"{scratch}/report")
    assert sorted(map(tuple, spark.read.schema(kind).option("header", True).csv(f"{scratch}/report").collect())) == rows


def test_empty_current_orders_have_all_columns(spark, scratch, sf001):
    from orderlens.sources.tables import order_events

    orders = order_events(spark, sf001)
    assert len(upsert.upsert_day_folders(spark, f"{scratch}/t", orders.limit(0)).columns) == 7
