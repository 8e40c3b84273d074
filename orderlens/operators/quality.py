"""Data-quality checks of the landed histories.

Counts of repeated rows use a two-level aggregation: rows are first grouped on all
their columns (which combines map-side, so a hot repeated row costs one record per
partition), and the per-row multiplicities are then summed per day folder.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.timestamps import decode_time_parts_sql, folder_date, is_undecodable, utc_date
from orderlens.operators.order_state import CREATING_EVENTS_SQL, creating_events
from orderlens.schemas import ALERT_FIELDS, FOLDER_FIELDS, ORDER_FIELDS

ORDER_SOURCE = "order_events"
ALERT_SOURCE = "alert_events"


def duplicate_order_events(stored_orders: DataFrame) -> DataFrame:
    """Distinct stored rows (all ten columns, null equal to null) present at least twice."""
    cols = ORDER_FIELDS + FOLDER_FIELDS
    return (
        stored_orders.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def _quality_by_folder(stored: DataFrame, source: str, fields: list[str], time_field: str) -> DataFrame:
    cols = fields + FOLDER_FIELDS
    weighted = stored.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    all_null = reduce(lambda a, b: a & b, [F.col(f).isNull() for f in fields])

    def weight(cond):
        return F.sum(F.when(cond, F.col("n")).otherwise(0))

    return weighted.groupBy(*FOLDER_FIELDS).agg(
        F.lit(source).alias("source"),
        F.sum("n").alias("rows"),
        weight(all_null).alias("allNullRows"),
        weight(F.col("orderId").isNull()).alias("nullOrderIds"),
        weight(is_undecodable(F.col(time_field))).alias("badTimes"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeatedRows"),
    )


def history_quality_report(stored_orders: DataFrame, stored_alerts: DataFrame) -> DataFrame:
    """Per history and day folder: rows, all-null rows, null ids, bad times, repeats."""
    cols = ["source", "year", "month", "day", "rows", "allNullRows", "nullOrderIds", "badTimes", "repeatedRows"]
    orders = _quality_by_folder(stored_orders, ORDER_SOURCE, ORDER_FIELDS, "createdAt").select(*cols)
    alerts = _quality_by_folder(stored_alerts, ALERT_SOURCE, ALERT_FIELDS, "detectedAt").select(*cols)
    return orders.unionByName(alerts)


def undecodable_event_times(stored_orders: DataFrame, stored_alerts: DataFrame) -> DataFrame:
    """Rows whose time array is present but names no real time."""
    orders = stored_orders.where(is_undecodable(F.col("createdAt"))).select(
        F.lit(ORDER_SOURCE).alias("source"), "orderId", F.col("createdAt").alias("parts")
    )
    alerts = stored_alerts.where(is_undecodable(F.col("detectedAt"))).select(
        F.lit(ALERT_SOURCE).alias("source"), "orderId", F.col("detectedAt").alias("parts")
    )
    return orders.unionByName(alerts)


def event_type_counts(stored_orders: DataFrame, stored_alerts: DataFrame) -> DataFrame:
    """Rows per verbatim event type in each history, a null type being its own value."""
    def counts(df: DataFrame, source: str) -> DataFrame:
        return df.groupBy("eventType").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(source).alias("source"), "eventType", "rows"
        )

    return counts(stored_orders, ORDER_SOURCE).unionByName(counts(stored_alerts, ALERT_SOURCE))


def late_events(orders_with_folder: DataFrame, late_after_seconds: int = 86_400) -> DataFrame:
    """Order rows stored more than a day after creation or filed under another day."""
    delay = (F.unix_micros("storedAt") - F.unix_micros("createdAt")) / F.lit(1_000_000.0)
    folder = folder_date(F.col("year"), F.col("month"), F.col("day"))
    misfiled = F.coalesce(folder != utc_date(F.col("createdAt")), F.lit(True))
    return (
        orders_with_folder.where(F.col("storedAt").isNotNull() & F.col("createdAt").isNotNull())
        .select(
            "orderId", "eventType", "createdAt", "storedAt", folder.alias("folderDate"),
            delay.alias("delaySeconds"), misfiled.alias("misfiled"),
        )
        .where((F.col("delaySeconds") > late_after_seconds) | F.col("misfiled"))
    )


def orphan_alerts(stored_orders: DataFrame, stored_alerts: DataFrame) -> DataFrame:
    """Alert order ids unknown to the order history, with their alert rows."""
    per_order = (
        stored_alerts.where(F.col("orderId").isNotNull())
        .groupBy("orderId")
        .agg(F.count(F.lit(1)).alias("alerts"))
    )
    known = stored_orders.where(F.col("orderId").isNotNull()).select("orderId")
    return per_order.join(known, "orderId", "left_anti")


def misfiled_alerts(orders: DataFrame, alerts_with_folder: DataFrame) -> DataFrame:
    """Alerts filed under a day other than their order's creation day."""
    creation = (
        creating_events(orders)
        .where(F.col("createdAt").isNotNull())
        .select("orderId", utc_date(F.col("createdAt")).alias("creationDay"))
    )
    return (
        alerts_with_folder.where(F.col("orderId").isNotNull())
        .select(
            "orderId",
            folder_date(F.col("year"), F.col("month"), F.col("day")).alias("folderDate"),
            utc_date(F.col("detectedAt")).alias("detectedDay"),
        )
        .join(creation, "orderId")
        .where(~F.col("folderDate").eqNullSafe(F.col("creationDay")))
        .select("orderId", "folderDate", "creationDay", "detectedDay")
    )


def alert_total_mismatch(orders: DataFrame, alerts: DataFrame) -> DataFrame:
    """Alerts whose amount differs from the amount of the order's creating event."""
    creation = creating_events(orders).where(F.col("total").isNotNull()).select(
        "orderId", F.col("total").alias("orderTotal")
    )
    return (
        alerts.where(F.col("orderId").isNotNull() & F.col("total").isNotNull())
        .select("orderId", F.col("total").alias("alertTotal"))
        .join(creation, "orderId")
        .where(F.col("alertTotal") != F.col("orderTotal"))
        .select(
            "orderId", "alertTotal", "orderTotal",
            (F.col("alertTotal") - F.col("orderTotal")).cast("decimal(19,2)").alias("difference"),
        )
    )


# Reference SQL (DuckDB) for the checks above.
_CREATED_AT = decode_time_parts_sql("createdAt")
_DETECTED_AT = decode_time_parts_sql("detectedAt")
_FOLDER_DATE = "try_cast(printf('%04d-%02d-%02d', year, month, day) AS DATE)"

DUPLICATE_ORDER_EVENTS_SQL = (
    "SELECT eventType, storedAt, orderId, userId, total, itemCount, createdAt, year, month, day, "
    "count(*) AS copies FROM order_events GROUP BY ALL HAVING count(*) >= 2"
)


def _quality_sql(table: str, fields: list[str], time_field: str) -> str:
    all_null = " AND ".join(f"{f} IS NULL" for f in fields)
    decoded = decode_time_parts_sql(time_field)
    return (
        f"SELECT '{table}' AS source, year, month, day, count(*) AS rows, "
        f"count(*) FILTER (WHERE {all_null}) AS allNullRows, "
        "count(*) FILTER (WHERE orderId IS NULL) AS nullOrderIds, "
        f"count(*) FILTER (WHERE {time_field} IS NOT NULL AND {decoded} IS NULL) AS badTimes, "
        f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table} d "
        f" WHERE d.year = t.year AND d.month = t.month AND d.day = t.day)) AS repeatedRows "
        f"FROM {table} t GROUP BY year, month, day"
    )


HISTORY_QUALITY_REPORT_SQL = (
    _quality_sql("order_events", ORDER_FIELDS, "createdAt")
    + " UNION ALL "
    + _quality_sql("alert_events", ALERT_FIELDS, "detectedAt")
)
UNDECODABLE_EVENT_TIMES_SQL = (
    f"SELECT 'order_events' AS source, orderId, createdAt AS parts FROM order_events "
    f"WHERE createdAt IS NOT NULL AND {_CREATED_AT} IS NULL UNION ALL "
    f"SELECT 'alert_events', orderId, detectedAt FROM alert_events "
    f"WHERE detectedAt IS NOT NULL AND {_DETECTED_AT} IS NULL"
)
EVENT_TYPE_COUNTS_SQL = (
    "SELECT 'order_events' AS source, eventType, count(*) AS rows FROM order_events GROUP BY eventType "
    "UNION ALL SELECT 'alert_events', eventType, count(*) FROM alert_events GROUP BY eventType"
)
LATE_EVENTS_SQL = (
    "SELECT orderId, eventType, createdAt, storedAt, folderDate, delaySeconds, misfiled FROM ("
    f" SELECT orderId, eventType, ts AS createdAt, storedAt, {_FOLDER_DATE} AS folderDate,"
    "  (epoch_us(storedAt) - epoch_us(ts)) / 1000000.0 AS delaySeconds,"
    f"  coalesce({_FOLDER_DATE} <> ts::DATE, true) AS misfiled"
    f" FROM (SELECT *, {_CREATED_AT} AS ts FROM order_events) WHERE storedAt IS NOT NULL AND ts IS NOT NULL)"
    " WHERE delaySeconds > 86400 OR misfiled"
)
ORPHAN_ALERTS_SQL = (
    "SELECT orderId, count(*) AS alerts FROM alert_events WHERE orderId IS NOT NULL "
    "AND orderId NOT IN (SELECT orderId FROM order_events WHERE orderId IS NOT NULL) GROUP BY orderId"
)
MISFILED_ALERTS_SQL = (
    f"WITH {CREATING_EVENTS_SQL} "
    f"SELECT a.orderId, {_FOLDER_DATE} AS folderDate, c.createdAt::DATE AS creationDay, "
    f"({_DETECTED_AT})::DATE AS detectedDay FROM alert_events a JOIN creating c USING (orderId) "
    f"WHERE c.createdAt IS NOT NULL AND {_FOLDER_DATE} IS DISTINCT FROM c.createdAt::DATE"
)
ALERT_TOTAL_MISMATCH_SQL = (
    f"WITH {CREATING_EVENTS_SQL} "
    "SELECT a.orderId, a.total AS alertTotal, c.total AS orderTotal, "
    "(a.total - c.total)::DECIMAL(19,2) AS difference FROM alert_events a JOIN creating c USING (orderId) "
    "WHERE c.total IS NOT NULL AND a.total IS NOT NULL AND a.total <> c.total"
)
