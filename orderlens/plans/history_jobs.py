"""History jobs: generate synthetic histories, export typed events back to JSON Lines
and run the report over generated data.

Each request row of a settings table is one independent job; its rows are generated,
encoded and written in parallel (see ``orderlens.operators.synthetic``).  Written
line counts are taken from the written files.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.operators import encode, synthetic
from orderlens.sources.history import read_stored_alerts, read_stored_orders
from orderlens.sources.sinks import write_day_partitioned_lines
from orderlens.sources.workspace import described

#: What one task writes at most: many small files, or many lines in few files.
FILES_PER_TASK, LINES_PER_TASK = 200, 250_000

WRITE_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("setting_id", T.LongType()),
        T.StructField("ordersWritten", T.LongType()),
        T.StructField("alertsWritten", T.LongType()),
    ]
)


def write_lines_counted(lines: DataFrame, root: str, max_lines: int, salts: int = 1, tasks: int | None = None) -> int:
    """Write ``lines`` under ``root`` by day folder and return how many lines the written
    files hold (counted from the files, so the number is what a reader will see)."""
    write_day_partitioned_lines(lines, root, max_lines, salts=salts, tasks=tasks)
    spark = lines.sparkSession
    return spark.read.text(root).count()


def write_generated_history(spark: SparkSession, setting: DataFrame, base: str) -> tuple[int, int, dict]:
    """Generate one request's orders and alerts and write them under ``base``.

    ``setting`` is a one-row table of raw settings.  Both roots, ``orders-bulk`` and
    ``alerts-bulk``, are replaced.  Returns the order and alert counts and the
    effective settings.
    """
    effective = synthetic.effective_settings(setting).first().asDict()
    per_day = effective["n"] / effective["span"]
    salts = max(1, math.ceil(per_day / effective["chunk"]))
    files = math.ceil(effective["n"] / effective["chunk"])
    tasks = math.ceil(files / FILES_PER_TASK + effective["n"] / LINES_PER_TASK) or 1
    orders = synthetic.generate_orders(setting)
    order_lines = encode.encode_order_lines(synthetic.order_events(orders))
    alerts = synthetic.derive_alerts(orders, F.col("rate"), F.col("seed"))
    alert_lines = encode.encode_alert_lines(alerts)
    root = base.rstrip("/")
    with described(spark, f"orderlens generator: request {effective['setting_id']} orders"):
        written_orders = write_lines_counted(order_lines, f"{root}/orders-bulk", effective["chunk"], salts, tasks)
    with described(spark, f"orderlens generator: request {effective['setting_id']} alerts"):
        written_alerts = write_lines_counted(alert_lines, f"{root}/alerts-bulk", effective["chunk"], salts, tasks)
    return written_orders, written_alerts, effective


def _for_each_request(settings: DataFrame, work, parallel: int) -> list:
    """Run ``work(setting_id, one_row_settings)`` for every request.

    Requests are independent jobs, so up to ``parallel`` of them are submitted at once
    from driver threads; Spark's scheduler shares the executors between them.  The
    request ids are a small control table, read once.
    """
    ids = [row.setting_id for row in settings.select("setting_id").collect()]

    def run(setting_id):
        return work(setting_id, settings.where(F.col("setting_id") == setting_id))

    with ThreadPoolExecutor(max_workers=max(1, int(parallel))) as pool:
        return list(pool.map(run, ids))


def synthetic_history(spark: SparkSession, settings: DataFrame, base: str, parallel: int = 4) -> DataFrame:
    """Write one synthetic history per request under ``base/setting=<id>``; returns the
    number of orders and alerts written per request."""
    def work(setting_id, one):
        orders, alerts, _ = write_generated_history(spark, one, f"{base.rstrip('/')}/setting={setting_id}")
        return (setting_id, orders, alerts)

    return spark.createDataFrame(_for_each_request(settings, work, parallel), WRITE_COUNTS_SCHEMA)


SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("setting_id", T.LongType()),
        T.StructField("totalOrders", T.LongType()),
        T.StructField("totalAlerts", T.LongType()),
        T.StructField("percentageOrdersWithAlerts", T.DoubleType()),
        T.StructField("averageOrderTotal", T.DoubleType()),
        T.StructField("averageItemCount", T.DoubleType()),
    ]
)


def generate_and_report(spark: SparkSession, settings: DataFrame, base: str, parallel: int = 4) -> DataFrame:
    """Stress run: per request, write a synthetic history, read it back through the
    declared schemas and write the five report folders; returns the summary rows."""
    from orderlens.plans.report import run_report

    def work(setting_id, one):
        root = f"{base.rstrip('/')}/setting={setting_id}"
        write_generated_history(spark, one, root)
        summary = run_report(
            spark,
            read_stored_orders(spark, f"{root}/orders-bulk"),
            read_stored_alerts(spark, f"{root}/alerts-bulk"),
            f"{root}/reports",
            show=False,
            parse_once=True,
        )
        return (setting_id, *summary.first())

    return spark.createDataFrame(_for_each_request(settings, work, parallel), SUMMARY_SCHEMA)


def export_order_history(typed_orders: DataFrame, target: str, max_lines: int = 5_000) -> DataFrame:
    """Write typed orders as JSON Lines under ``target/orders``, filed by creation day;
    returns the written lines with their order id and day folder."""
    lines = encode.encode_order_lines(typed_orders)
    write_day_partitioned_lines(lines, f"{target.rstrip('/')}/orders", max_lines)
    return lines


def export_alert_history(typed_alerts_with_folder: DataFrame, target: str, max_lines: int = 5_000) -> DataFrame:
    """Write typed alerts as JSON Lines under ``target/alerts``, each in the day folder
    it was filed under; returns the written lines."""
    lines = encode.encode_alert_lines(typed_alerts_with_folder)
    write_day_partitioned_lines(lines, f"{target.rstrip('/')}/alerts", max_lines)
    return lines
