"""Typed events back to the stored JSON Lines format.

A line is one JSON object without white space, keys in stored order, null fields
omitted; ``storedAt`` is ``yyyy-MM-dd HH:mm:ss`` (fraction cut off); ``total`` keeps
exactly two decimals; times are seven-part arrays with nanos = microseconds * 1000.
Spark's JSON writer does the string escaping.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.timestamps import day_folder_keys, encode_time_parts

JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd HH:mm:ss", "timeZone": "UTC", "ignoreNullFields": "true"}


def _event_line(detail: str, time_field: str, parts: F.Column) -> F.Column:
    total = F.col("total").cast("decimal(18,2)").alias("total")
    fields = F.struct("eventType", "storedAt", "orderId", "userId", total, detail, parts.alias(time_field))
    return F.to_json(fields, JSON_OPTIONS)


def stored_order_line(parts: F.Column) -> F.Column:
    """The line of an order whose time array is ``parts``, whatever time it names."""
    return _event_line("itemCount", "createdAt", parts)


def stored_alert_line(parts: F.Column) -> F.Column:
    """The line of an alert whose time array is ``parts``, whatever time it names."""
    return _event_line("razones", "detectedAt", parts)


def order_line(typed: DataFrame) -> F.Column:
    return stored_order_line(encode_time_parts(F.col("createdAt")))


def alert_line(typed: DataFrame) -> F.Column:
    return stored_alert_line(encode_time_parts(F.col("detectedAt")))


def encode_order_lines(orders: DataFrame) -> DataFrame:
    """Typed orders with a decodable createdAt as lines filed under their creation day."""
    rows = orders.where(F.col("createdAt").isNotNull())
    return rows.select("orderId", *day_folder_keys(F.col("createdAt")), order_line(rows).alias("line"))


def encode_alert_lines(alerts_with_folder: DataFrame) -> DataFrame:
    """Typed alerts as lines, kept in the day folder they were filed under."""
    return alerts_with_folder.select(
        "orderId",
        F.lpad(F.col("year").cast("string"), 4, "0").alias("year"),
        F.lpad(F.col("month").cast("string"), 2, "0").alias("month"),
        F.lpad(F.col("day").cast("string"), 2, "0").alias("day"),
        alert_line(alerts_with_folder).alias("line"),
    )
