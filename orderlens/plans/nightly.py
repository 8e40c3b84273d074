"""Load raw history into typed tables, one day folder after another.

Below ``target`` the job keeps:

* ``events/source=orders`` and ``events/source=alerts``: each event once, typed, under the day folder that brought it;
* ``quarantine``: lines that yield no usable event, with the reason;
* ``loads``: one row per history and loaded day folder, which accounts for every line of it.

The row in ``loads`` is written last.  A run that was stopped begins again with the first folder that has none, and
replaces whatever that folder had written before.  The source files are only read.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.timestamps import decode_time_parts, utc_date
from orderlens.plans.landing import line_check
from orderlens.plans.upkeep import FOLDER, one_shape
from orderlens.schemas import STORED_ALERT_SCHEMA, STORED_ORDER_SCHEMA
from orderlens.sources.lines import alert_lines, folder_part, history_root, is_blank, order_lines, parse_lines
from orderlens.sources.workspace import new_run_folder

LOADS = "source string, year int, month int, day int, lines bigint, quarantined bigint, newEvents bigint, repeatedEvents bigint"
FIELDS = (
    "eventType string, storedAt timestamp, orderId bigint, userId bigint, total decimal(18,2), itemCount int, "
    "razones array<string>, eventTime timestamp"
)
QUARANTINE = "path string, line string, reason string, source string, year int, month int, day int"
EVENTS = f"{FIELDS}, eventDay date, source string, year int, month int, day int"


def loaded_events(spark: SparkSession, target: str) -> DataFrame:
    """Every event loaded so far, once, with its history (``source``) and the day folder that brought it."""
    return spark.read.schema(EVENTS).parquet(f"{target}/events")


def quarantined_lines(spark: SparkSession, target: str) -> DataFrame:
    """Every line set aside so far, with the reason."""
    return spark.read.schema(QUARANTINE).json(f"{target}/quarantine")


def _stage(lines: DataFrame, loads: DataFrame, run: str) -> tuple[DataFrame, DataFrame]:
    """Check and parse the lines of all folders not yet loaded in one pass, and store them by day folder."""
    path, line = F.col("path"), F.col("line")
    filed = lines.select("path", "line", history_root(path).alias("source"), *[folder_part(path, c).try_cast("int").alias(c) for c in FOLDER])
    filed = filed.where(F.col("source").isNotNull() & F.expr("year + month + day").isNotNull())
    # One small row per loaded day.
    pending = filed.join(F.broadcast(loads.select(*FOLDER).distinct()), list(FOLDER), "left_anti")
    checked = pending.withColumn("reason", F.when(~is_blank(line), line_check(path, line)))
    checked.hint("rebalance", *FOLDER).write.partitionBy(*FOLDER).parquet(f"{run}/lines")
    checked = lines.sparkSession.read.schema(checked.schema).parquet(f"{run}/lines")
    good = checked.where("reason IS NULL")
    events = one_shape(
        parse_lines(order_lines(good), STORED_ORDER_SCHEMA), parse_lines(alert_lines(good), STORED_ALERT_SCHEMA),
        "eventTime", decode_time_parts, *FOLDER,
    ).withColumn("eventDay", utc_date(F.col("eventTime")))
    events = events.groupBy(*events.columns).agg(F.count(F.lit(1)).alias("copies"))
    events.hint("rebalance", *FOLDER).write.partitionBy(*FOLDER).parquet(f"{run}/events")
    return checked, lines.sparkSession.read.schema(events.schema).parquet(f"{run}/events")


def _replace_folder(rows: DataFrame, path: str, fmt: str) -> None:
    """Write ``rows`` to their day folders, in place of what these held."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("source", *FOLDER).format(fmt).save(path)


def _new_events(events: DataFrame, before: DataFrame, run: str) -> DataFrame:
    """Each event that was not loaded ``before``, once, under its earliest day folder; stored by day folder.

    Events are compared by all fields; null equals null.
    """
    fields = [field.split()[0] for field in FIELDS.split(", ")]
    first = events.groupBy("source", "eventDay", *fields).agg(F.min(F.struct(*FOLDER)).alias("folder"))
    old = before.select(*[F.col(c).alias(f"old_{c}") for c in ("source", "eventDay", *fields)])
    # Good lines always have an order id and a time, so these spread the join.
    same = [F.col(c) == F.col(f"old_{c}") for c in ("source", "eventDay", "orderId", "eventTime")]
    same += [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in fields if c not in ("orderId", "eventTime")]
    new = first.join(old, same, "left_anti").select(*fields, "eventDay", "source", "folder.*")
    new.hint("rebalance", *FOLDER).write.partitionBy(*FOLDER).parquet(f"{run}/new")
    return events.sparkSession.read.schema(new.schema).parquet(f"{run}/new")


def _load_day(checked: DataFrame, new: DataFrame, target: str, found: list[Row]) -> None:
    """Load one day folder of both histories; ``found`` has the counts of each."""
    this_day = " AND ".join(f"{c} = {found[0][c]}" for c in FOLDER)
    if any(row.quarantined for row in found):
        _replace_folder(checked.where(this_day).where("reason IS NOT NULL"), f"{target}/quarantine", "json")
    if any(row.newEvents for row in found):
        _replace_folder(new.where(this_day), f"{target}/events", "parquet")
    rows = []
    for row in found:
        account = {"newEvents": row.newEvents, "repeatedEvents": row.events - row.newEvents}
        rows.append({c: row[c] for c in ("source", *FOLDER, "lines", "quarantined")} | account)
    written = checked.sparkSession.createDataFrame(pa.Table.from_pylist(rows))
    written = written.select(*[F.col(c).cast(kind) for c, kind in (column.split() for column in LOADS.split(", "))])
    written.coalesce(1).write.mode("append").parquet(f"{target}/loads")


def load_day_folders(lines: DataFrame, target: str, most_days: int | None = None) -> DataFrame:
    """Load the day folders of raw history ``lines`` that ``target`` does not have yet, the earliest first, and at most
    ``most_days`` of them.

    Returns one row per history and loaded folder: its ``lines``, those ``quarantined``, its distinct ``newEvents``,
    which no folder loaded before holds, and all its other events (``repeatedEvents``).  Lines outside day folders are ignored.
    """
    spark, target = lines.sparkSession, target.rstrip("/")
    # Appending no rows creates the tables on the first run.
    spark.createDataFrame([], LOADS).write.mode("append").parquet(f"{target}/loads")
    spark.createDataFrame([], EVENTS).write.mode("append").partitionBy("source", *FOLDER).parquet(f"{target}/events")
    spark.createDataFrame([], QUARANTINE).write.mode("append").partitionBy("source", *FOLDER).json(f"{target}/quarantine")
    loads = spark.read.schema(LOADS).parquet(f"{target}/loads")
    run = new_run_folder(spark, "nightly-load")
    checked, events = _stage(lines, loads, run)
    # What a stopped run left of a folder without a row in the table of loads doesn't count as loaded.
    before = loaded_events(spark, target).join(F.broadcast(loads.select(*FOLDER).distinct()), list(FOLDER), "left_semi")
    # What is new is settled for all folders at once, so a folder only has its own rows to write.
    new = _new_events(events, before, run)
    keys = ["source", *FOLDER]
    counts = checked.groupBy(*keys).agg(F.count(F.lit(1)).alias("lines"), F.count("reason").alias("quarantined"))
    counts = counts.join(events.groupBy(*keys).agg(F.sum("copies").alias("events")), keys, "left")
    counts = counts.join(new.groupBy(*keys).agg(F.count(F.lit(1)).alias("newEvents")), keys, "left")
    # Two rows per day folder, whatever the folders hold.
    by_day: dict[tuple, list[Row]] = {}
    for row in counts.fillna(0, ["events", "newEvents"]).orderBy(*FOLDER).collect():
        by_day.setdefault((row.year, row.month, row.day), []).append(row)
    for found in list(by_day.values())[:most_days]:
        _load_day(checked, new, target, found)
    return spark.read.schema(LOADS).parquet(f"{target}/loads")
