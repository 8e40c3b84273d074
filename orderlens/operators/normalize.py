"""Stored events to typed events: keep the seven stored fields and decode the time array."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.timestamps import decode_time_parts, decode_time_parts_sql


def normalize_orders(stored: DataFrame, keep_folder: bool = False) -> DataFrame:
    """Typed orders; the day folder is dropped unless ``keep_folder``."""
    cols = [
        "eventType", "storedAt", "orderId", "userId", "total", "itemCount",
        decode_time_parts(F.col("createdAt")).alias("createdAt"),
    ]
    if keep_folder:
        cols += ["year", "month", "day"]
    return stored.select(*cols)


def normalize_alerts(stored: DataFrame, keep_folder: bool = False) -> DataFrame:
    """Typed alerts; ``razones`` stays verbatim, the day folder is dropped unless ``keep_folder``."""
    cols = [
        "eventType", "storedAt", "orderId", "userId", "total", "razones",
        decode_time_parts(F.col("detectedAt")).alias("detectedAt"),
    ]
    if keep_folder:
        cols += ["year", "month", "day"]
    return stored.select(*cols)


# Reference SQL (DuckDB) over the stored tables, for checking the two operators.
NORMALIZE_ORDERS_SQL = (
    "SELECT eventType, storedAt, orderId, userId, total, itemCount, "
    f"{decode_time_parts_sql('createdAt')} AS createdAt FROM order_events"
)
NORMALIZE_ALERTS_SQL = (
    "SELECT eventType, storedAt, orderId, userId, total, razones, "
    f"{decode_time_parts_sql('detectedAt')} AS detectedAt FROM alert_events"
)
