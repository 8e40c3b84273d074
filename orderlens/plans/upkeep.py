"""Jobs that put a stored history in order.

Neither changes the files that it reads: the clean history goes to new ``orders`` and ``alerts``
roots below ``target``, in the stored JSON format.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.timestamps import decode_time_parts, decode_time_parts_sql, encode_time_parts, utc_date
from orderlens.operators.encode import stored_alert_line, stored_order_line
from orderlens.schemas import STORED_ALERT_SCHEMA, STORED_ORDER_SCHEMA
from orderlens.sources.lines import alert_lines, order_lines, parse_lines
from orderlens.sources.sinks import tasks_for, write_day_partitioned_lines
from orderlens.sources.workspace import stored

FOLDER = ("year", "month", "day")
SHARED = ("eventType", "storedAt", "orderId", "userId", "total")


def one_shape(orders: DataFrame, alerts: DataFrame, time: str, decode, *others: str) -> DataFrame:
    """Both stored histories with a ``source`` and their time, passed through ``decode``, in one column ``time``."""
    no_reasons, no_items = F.lit(None).cast("array<string>").alias("razones"), F.lit(None).cast("int").alias("itemCount")
    left = orders.select(F.lit("orders").alias("source"), *SHARED, "itemCount", no_reasons, decode(F.col("createdAt")).alias(time), *others)
    right = alerts.select(F.lit("alerts").alias("source"), *SHARED, no_items, "razones", decode(F.col("detectedAt")).alias(time), *others)
    return left.union(right)


def _write_histories(events: DataFrame, parts: Column, target: str, max_lines: int) -> None:
    """Write ``events`` as stored JSON lines to their day folders."""
    folder = [F.lpad(F.col(c).cast("string"), width, "0").alias(c) for c, width in zip(FOLDER, (4, 2, 2))]
    for source, line in (("orders", stored_order_line), ("alerts", stored_alert_line)):
        lines = events.where(F.col("source") == source).select(*folder, line(parts).alias("line"))
        write_day_partitioned_lines(lines, f"{target.rstrip('/')}/{source}", max_lines)


def consolidate_history(lines: DataFrame, target: str, max_lines: int = 5_000) -> DataFrame:
    """Write each event of raw history ``lines`` once, whatever files hold it, and return the events.

    Lines hold the same event if all its fields have the same values once parsed, so key order, unknown
    keys and quoting make no difference.  An event is filed under the earliest day folder that holds it.
    ``singleCopies`` and ``bulkCopies`` tell how often it was found in each layout.  Lines that give no event are left out.
    """
    parsed = [
        parse_lines(order_lines(lines), STORED_ORDER_SCHEMA, keep=("path",)),
        parse_lines(alert_lines(lines), STORED_ALERT_SCHEMA, keep=("path",)),
    ]
    found = one_shape(*parsed, "eventTime", decode_time_parts, *FOLDER, "path")
    fields = [c for c in found.columns if c not in (*FOLDER, "path")]
    found = found.where(F.coalesce(*[F.col(c).cast("string") for c in fields[1:]]).isNotNull())
    single = F.col("path").contains("/orders/") | F.col("path").contains("/alerts/")
    folder = F.when(F.col("year").isNotNull(), F.struct(*FOLDER))
    events = found.groupBy(*fields).agg(F.min(folder).alias("folder"), F.count_if(single).alias("singleCopies"), F.count_if(~single).alias("bulkCopies"))
    events = stored(events.select(*fields, "folder.*", "singleCopies", "bulkCopies"))
    _write_histories(events, encode_time_parts(F.col("eventTime")), target, max_lines)
    return events


def with_due_folders(orders: DataFrame, alerts: DataFrame) -> DataFrame:
    """All rows of both stored histories in one shape, with the day folder they belong in and whether that is another
    (``moved``).

    An order event belongs to the day of its own creation time or, without one, to the day its order was
    created; an alert to the day its order was created.  Rows without such a day stay where they are.
    """
    # Both sides of the join are dealt by the number of rows, so the memory of a task does not grow with the histories.
    tasks = tasks_for(orders.sparkSession, orders.count() + alerts.count())
    created = orders.where("eventType = 'CREATED' AND orderId IS NOT NULL")
    created = created.select(F.col("orderId").alias("created_order"), decode_time_parts(F.col("createdAt")).alias("time"))
    created = created.where("time IS NOT NULL").repartition(tasks, "created_order").groupBy("created_order").agg(utc_date(F.min("time")).alias("created"))
    rows = one_shape(orders, alerts, "parts", lambda parts: parts, *FOLDER)
    own = F.when(F.col("source") == "orders", utc_date(decode_time_parts(F.col("parts"))))
    rows = rows.withColumn("own", own)
    # Only rows that need their order's date are joined, so rows without an order id never meet in one task.
    asks = F.col("own").isNull() & F.col("orderId").isNotNull()
    joined = rows.where(asks).repartition(tasks, "orderId").join(created, F.col("orderId") == F.col("created_order"), "left").drop("created_order")
    dated = joined.union(rows.where(~asks).withColumn("created", F.lit(None).cast("date")))
    due = F.coalesce("own", "created")
    new = [F.coalesce(part(due), F.col(c)).alias(c) for part, c in zip((F.year, F.month, F.dayofmonth), FOLDER)]
    moved = ~F.struct(*new).eqNullSafe(F.struct(*FOLDER))
    return dated.select("source", *SHARED, "itemCount", "razones", "parts", *new, moved.alias("moved"))


def repair_day_folders(orders: DataFrame, alerts: DataFrame, target: str, max_lines: int = 5_000) -> DataFrame:
    """Write both stored histories to the day folders their rows belong in, and return the rows (``with_due_folders``)."""
    rows = stored(with_due_folders(orders, alerts))
    _write_histories(rows, F.col("parts"), target, max_lines)
    return rows


def erase_buyers(orders: DataFrame, alerts: DataFrame, buyers: Sequence[int], target: str, max_lines: int = 5_000) -> DataFrame:
    """Write both stored histories without some buyers, and return the rows that stay.

    A row goes if it names a buyer of ``buyers``, or an order that any row of either history links to one, so events
    that leave the buyer out go too.
    """
    rows = one_shape(orders, alerts, "parts", lambda parts: parts, *FOLDER)
    listed = F.coalesce(F.col("userId").isin(list(buyers)), F.lit(False))
    # Stored first, so that Spark knows how few they are and can send them to the rows instead of shuffling both histories.
    erased = stored(rows.where(listed & F.col("orderId").isNotNull()).select("orderId").distinct())
    others = rows.where(~listed)
    # Rows without an order id stay out of the join, where they would meet in one task.
    kept = others.where("orderId IS NOT NULL").join(erased, "orderId", "left_anti").select(rows.columns)
    kept = stored(kept.union(others.where("orderId IS NULL")))
    _write_histories(kept, F.col("parts"), target, max_lines)
    return kept


# Reference SQL (DuckDB) for the folders that rows belong in.
DUE_FOLDERS_SQL = f"""
WITH created AS (SELECT orderId, min({decode_time_parts_sql("createdAt")})::DATE AS created
  FROM order_events WHERE eventType = 'CREATED' AND orderId IS NOT NULL GROUP BY orderId),
both_histories AS (
  SELECT 'orders' AS source, eventType, storedAt, orderId, userId, total, itemCount, NULL::VARCHAR[] AS razones, createdAt AS parts,
    year, month, day, coalesce({decode_time_parts_sql("createdAt")}::DATE, created) AS due
  FROM order_events LEFT JOIN created USING (orderId)
  UNION ALL
  SELECT 'alerts', eventType, storedAt, orderId, userId, total, NULL, razones, detectedAt, year, month, day, created
  FROM alert_events LEFT JOIN created USING (orderId))
SELECT source, eventType, storedAt, orderId, userId, total, itemCount, razones, parts,
  coalesce(year(due), year)::INT AS year, coalesce(month(due), month)::INT AS month, coalesce(day(due), day)::INT AS day,
  due IS NOT NULL AND (year(due), month(due), day(due)) IS DISTINCT FROM (year, month, day) AS moved
FROM both_histories"""

# Reference SQL (DuckDB) for the rows that stay once buyers 777, 1000 and 1001 are erased.
ERASE_BUYERS_SQL = """
WITH both_histories AS (
  SELECT 'orders' AS source, eventType, storedAt, orderId, userId, total, itemCount, NULL::VARCHAR[] AS razones, createdAt AS parts, year, month, day FROM order_events
  UNION ALL
  SELECT 'alerts', eventType, storedAt, orderId, userId, total, NULL, razones, detectedAt, year, month, day FROM alert_events),
erased AS (SELECT DISTINCT orderId FROM both_histories WHERE userId IN (777, 1000, 1001) AND orderId IS NOT NULL)
SELECT * FROM both_histories b WHERE coalesce(userId NOT IN (777, 1000, 1001), true)
  AND NOT EXISTS (SELECT 1 FROM erased e WHERE e.orderId = b.orderId)"""
