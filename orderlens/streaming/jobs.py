"""Streaming versions of the report metrics, de-duplication, a stream-stream join and
continuous ingestion of raw history lines.

The ``*_stream`` functions build streaming DataFrames; the ``run_*`` functions start
them with a checkpoint and sink, process everything available (``availableNow``), and
return the published result as a batch DataFrame.  Running a ``run_*`` function again
with the same checkpoint after new files land continues from the saved state.

Exact distinct counts are kept in state by de-duplicating keys in a branch of the
stream and counting the surviving first occurrences, since streaming aggregation has
no distinct aggregate.  No watermark drops rows in the keyed aggregations: every row is
counted whatever its arrival order, and the join finds every pair however late a row comes.
State therefore grows with the keys, so these jobs keep it in RocksDB, on the executors' disks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.numbers import percentage, round_half_up
from orderlens.functions.timestamps import decode_time_parts
from orderlens.operators.normalize import normalize_alerts, normalize_orders
from orderlens.schemas import CREATED, FOLDER_FIELDS, ORDER_FIELDS
from orderlens.sources.lines import parse_alert_lines, parse_order_lines
from orderlens.streaming.sinks import KeyedUpdateLog, run_to_end, start_with_disk_state


def read_stream(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the files landing under ``path``, read with a declared schema."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(path)


def _start_keyed(result: DataFrame, keys: list[str], output: str, checkpoint: str, mode: str = "update"):
    log = KeyedUpdateLog(output, keys)
    writer = result.writeStream.outputMode(mode).foreachBatch(log.write_batch)
    run_to_end(start_with_disk_state(result.sparkSession, writer.option("checkpointLocation", checkpoint)))
    return log


# --- alerts per buyer and reason frequency -------------------------------------------

def alerts_per_user_stream(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("userId").agg(F.count(F.lit(1)).alias("alertCount"))


def reason_frequency_stream(alerts: DataFrame) -> DataFrame:
    return (
        alerts.select(F.explode("razones").alias("razon"))
        .where(F.col("razon").isNotNull())
        .groupBy("razon")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def run_alerts_per_user(spark: SparkSession, alerts: DataFrame, output: str, checkpoint: str) -> DataFrame:
    return _start_keyed(alerts_per_user_stream(alerts), ["userId"], output, checkpoint).current(spark)


def run_reason_frequency(spark: SparkSession, alerts: DataFrame, output: str, checkpoint: str) -> DataFrame:
    return _start_keyed(reason_frequency_stream(alerts), ["razon"], output, checkpoint).current(spark)


# --- report summary ------------------------------------------------------------------

def report_summary_stream(orders: DataFrame, alerts: DataFrame) -> DataFrame:
    """The running report summary over two streams, as one keyed row (``summaryKey`` 0)."""
    def shape(df: DataFrame, kind: str, total, items, order_id) -> DataFrame:
        return df.select(
            F.lit(kind).alias("kind"),
            total.cast("decimal(18,2)").alias("total"),
            items.cast("int").alias("itemCount"),
            order_id.cast("bigint").alias("orderId"),
        )

    order_rows = shape(orders, "order", F.col("total"), F.col("itemCount"), F.lit(None))
    alert_rows = shape(alerts, "alert", F.lit(None), F.lit(None), F.col("orderId"))
    first_alerts = shape(alerts, "alerted", F.lit(None), F.lit(None), F.col("orderId")).dropDuplicates(["orderId"])
    kind = F.col("kind")
    counts = order_rows.unionByName(alert_rows).unionByName(first_alerts).agg(
        F.count(F.when(kind == "order", 1)).alias("totalOrders"),
        F.count(F.when(kind == "alert", 1)).alias("totalAlerts"),
        F.count(F.when(kind == "alerted", 1)).alias("ordersWithAlerts"),
        F.avg("total").alias("avgTotal"),
        F.avg("itemCount").alias("avgItemCount"),
    )
    return counts.select(
        F.lit(0).alias("summaryKey"),
        "totalOrders",
        "totalAlerts",
        percentage(F.col("ordersWithAlerts"), F.col("totalOrders")).alias("percentageOrdersWithAlerts"),
        F.coalesce(round_half_up(F.col("avgTotal")), F.lit(0.0)).alias("averageOrderTotal"),
        F.coalesce(round_half_up(F.col("avgItemCount")), F.lit(0.0)).alias("averageItemCount"),
    )


SUMMARY_COLUMNS = ["totalOrders", "totalAlerts", "percentageOrdersWithAlerts", "averageOrderTotal", "averageItemCount"]


def run_report_summary(
    spark: SparkSession, orders: DataFrame, alerts: DataFrame, output: str, checkpoint: str
) -> DataFrame:
    log = _start_keyed(report_summary_stream(orders, alerts), ["summaryKey"], output, checkpoint, mode="complete")
    current = log.current(spark)
    if current is None:
        return spark.createDataFrame([(0, 0, 0.0, 0.0, 0.0)], ", ".join(
            f"{c} {t}" for c, t in zip(SUMMARY_COLUMNS, ["bigint", "bigint", "double", "double", "double"])
        ))
    return current.select(*SUMMARY_COLUMNS)


# --- hourly alert windows -------------------------------------------------------------

def hourly_alert_windows_stream(alerts: DataFrame, lateness: str | None = None) -> DataFrame:
    """Alert rows and distinct alerted orders per UTC detection hour.

    Without ``lateness`` every row counts whatever its arrival order, and state is kept
    for every window.  With ``lateness`` (for example ``"3 days"``) a watermark lets Spark
    drop the state of windows that far behind the newest detection time, and rows
    arriving later than that are dropped.
    """
    typed = alerts.select(decode_time_parts(F.col("detectedAt")).alias("detectedAt"), "orderId").where(
        F.col("detectedAt").isNotNull()
    )
    if lateness:
        typed = typed.withWatermark("detectedAt", lateness)
    keyed = typed.select(F.window("detectedAt", "1 hour").alias("window"), "orderId")
    rows = keyed.select("window", F.lit(True).alias("isRow"), "orderId")
    firsts = (
        keyed.where(F.col("orderId").isNotNull())
        .select("window", F.lit(False).alias("isRow"), "orderId")
        .dropDuplicates(["window", "orderId"])
    )
    return (
        rows.unionByName(firsts)
        .groupBy("window")
        .agg(
            F.count(F.when(F.col("isRow"), 1)).alias("alerts"),
            F.count(F.when(~F.col("isRow"), 1)).alias("alertedOrders"),
        )
        .select(
            F.col("window.start").alias("windowStart"),
            F.col("window.end").alias("windowEnd"),
            "alerts",
            "alertedOrders",
        )
    )


def run_hourly_alert_windows(
    spark: SparkSession, alerts: DataFrame, output: str, checkpoint: str, lateness: str | None = None
) -> DataFrame:
    log = _start_keyed(hourly_alert_windows_stream(alerts, lateness), ["windowStart"], output, checkpoint)
    return log.current(spark).select("windowStart", "windowEnd", "alerts", "alertedOrders")


# --- de-duplication ------------------------------------------------------------------

def dedup_order_events_stream(orders: DataFrame, lateness: str | None = None) -> DataFrame:
    """Each distinct stored order row once (all ten columns, null equal to null).

    Without ``lateness`` every row ever seen is remembered, so a re-delivery is dropped
    however late it comes.  With ``lateness`` the stream remembers rows only that long
    past the newest ``storedAt`` (``dropDuplicatesWithinWatermark``), which bounds state.
    """
    stored = ORDER_FIELDS + FOLDER_FIELDS
    if lateness:
        deduped = orders.withWatermark("storedAt", lateness).dropDuplicatesWithinWatermark(stored)
    else:
        deduped = orders.dropDuplicates(stored)
    return normalize_orders(deduped, keep_folder=True)


def run_dedup_order_events(
    spark: SparkSession, orders: DataFrame, output: str, checkpoint: str, lateness: str | None = None
) -> DataFrame:
    writer = dedup_order_events_stream(orders, lateness).writeStream.outputMode("append").format("parquet")
    run_to_end(start_with_disk_state(spark, writer.option("path", output).option("checkpointLocation", checkpoint)))
    return spark.read.parquet(output)


# --- stream-stream join --------------------------------------------------------------

def alert_order_join_stream(orders: DataFrame, alerts: DataFrame) -> DataFrame:
    """Alerts joined to their order's CREATED events detected within one day of creation.

    There is no watermark: a row finds its matches however late it arrives, so the join keeps all
    rows as state.
    """
    created = (
        normalize_orders(orders)
        .where((F.col("eventType") == CREATED) & F.col("orderId").isNotNull() & F.col("createdAt").isNotNull())
        .select(F.col("orderId").alias("orderKey"), "createdAt", F.col("total").alias("orderTotal"))
    )
    detected = (
        normalize_alerts(alerts)
        .where(F.col("orderId").isNotNull() & F.col("detectedAt").isNotNull())
        .select("orderId", "userId", "detectedAt", "razones")
    )
    condition = (
        (F.col("orderId") == F.col("orderKey"))
        & (F.col("detectedAt") >= F.col("createdAt"))
        & (F.col("detectedAt") <= F.col("createdAt") + F.expr("INTERVAL 1 DAY"))
    )
    return detected.join(created, condition, "inner").select(
        "orderId", "userId", "createdAt", "detectedAt", "orderTotal", "razones"
    )


def run_alert_order_join(
    spark: SparkSession, orders: DataFrame, alerts: DataFrame, output: str, checkpoint: str
) -> DataFrame:
    writer = alert_order_join_stream(orders, alerts).writeStream.outputMode("append").format("parquet")
    run_to_end(start_with_disk_state(spark, writer.option("path", output).option("checkpointLocation", checkpoint)))
    return spark.read.parquet(output)


# --- continuous ingestion of raw lines ------------------------------------------------

INGESTED_COLUMNS = ["source", "eventType", "storedAt", "orderId", "userId", "total", "eventTime", "year", "month", "day"]


def ingest_order_stream(lines: DataFrame) -> DataFrame:
    typed = normalize_orders(parse_order_lines(lines), keep_folder=True)
    return typed.select(
        F.lit("orders").alias("source"), "eventType", "storedAt", "orderId", "userId", "total",
        F.col("createdAt").alias("eventTime"), "year", "month", "day",
    )


def ingest_alert_stream(lines: DataFrame) -> DataFrame:
    typed = normalize_alerts(parse_alert_lines(lines), keep_folder=True)
    return typed.select(
        F.lit("alerts").alias("source"), "eventType", "storedAt", "orderId", "userId", "total",
        F.col("detectedAt").alias("eventTime"), "year", "month", "day",
    )


def run_ingest_history(spark: SparkSession, lines: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Append parsed orders and alerts to ``output/orders`` and ``output/alerts``
    (Parquet, partitioned by day folder); each has its own checkpoint, and the file
    sink's commit log makes every line land exactly once across restarts."""
    base, ckpt = output.rstrip("/"), checkpoint.rstrip("/")
    queries = []
    for name, stream in (("orders", ingest_order_stream(lines)), ("alerts", ingest_alert_stream(lines))):
        queries.append(
            stream.writeStream.outputMode("append")
            .format("parquet")
            .partitionBy("year", "month", "day")
            .option("path", f"{base}/{name}")
            .option("checkpointLocation", f"{ckpt}/{name}")
            .trigger(availableNow=True)
            .start()
        )
    for query in queries:
        run_to_end(query)
    orders = spark.read.parquet(f"{base}/orders").select(*INGESTED_COLUMNS)
    alerts = spark.read.parquet(f"{base}/alerts").select(*INGESTED_COLUMNS)
    return orders.unionByName(alerts)


