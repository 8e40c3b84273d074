"""Hours with unusual order volume for their place in the week."""

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from orderlens.functions.timestamps import MICROS_PER_HOUR, decode_time_parts_sql
from orderlens.operators.activity import hourly_order_volume

WEEK_HOURS = 168

#: Hours from the Monday that starts a week to the epoch, a Thursday.
EPOCH_IN_WEEK = 72


def hourly_volume_anomalies(orders: DataFrame, width: float = 6.0) -> DataFrame:
    """Order events of every hour, with the median of the same hour of other weeks.

    ``spread`` is the median distance from that median (both resist the very surges and outages looked for).
    ``anomaly`` is ``high`` or ``low`` more than ``width`` spreads away; a spread below 1 counts as 1.  Hours without
    events count as 0 from the first to the last hour, except in weeks without any event.
    """
    number = F.floor(F.unix_micros("hour") / F.lit(MICROS_PER_HOUR))
    listed = hourly_order_volume(orders).select(number.alias("number"), "orders")
    week = F.floor((F.col("number") + EPOCH_IN_WEEK) / WEEK_HOURS)
    # One row for each week of history, so a window without partitions stays small.
    weeks = listed.groupBy(week.alias("week")).agg(F.min("number").alias("first"), F.max("number").alias("last"))
    weeks = weeks.select((F.col("week") * WEEK_HOURS - EPOCH_IN_WEEK).alias("start"), F.min("first").over(W.partitionBy()).alias("first"), F.max("last").over(W.partitionBy()).alias("last"))
    hours = weeks.select(F.explode(F.sequence(F.greatest("start", "first"), F.least(F.col("start") + WEEK_HOURS - 1, "last"))).alias("number"))
    counted = hours.join(listed, "number", "left").select("number", F.coalesce("orders", F.lit(0)).alias("orders"))
    # A partition of this window has one row for each week.
    same_hour = W.partitionBy(F.pmod("number", F.lit(WEEK_HOURS)))
    expected = counted.withColumn("expected", F.median("orders").over(same_hour))
    spread = expected.withColumn("spread", F.median(F.abs(F.col("orders") - F.col("expected"))).over(same_hour))
    over, allowed = F.col("orders") - F.col("expected"), F.greatest("spread", F.lit(1.0)) * width
    return spread.select(
        F.timestamp_micros(F.col("number") * MICROS_PER_HOUR).alias("hour"), "orders", "expected", "spread",
        F.when(over > allowed, "high").when(-over > allowed, "low").alias("anomaly"),
    )


# Reference SQL (DuckDB).
HOURLY_VOLUME_ANOMALIES_SQL = f"""
WITH listed AS (SELECT date_trunc('hour', created) AS hour, count(*) AS orders
  FROM (SELECT {decode_time_parts_sql("createdAt")} AS created FROM order_events) WHERE created IS NOT NULL GROUP BY 1),
weeks AS (SELECT DISTINCT date_trunc('week', hour)::TIMESTAMP AS week FROM listed),
hours AS (SELECT week + to_hours(i) AS hour FROM weeks, range(168) r(i)),
counted AS (SELECT hour, coalesce(orders, 0) AS orders FROM hours LEFT JOIN listed USING (hour)
  WHERE hour BETWEEN (SELECT min(hour) FROM listed) AND (SELECT max(hour) FROM listed)),
medians AS (SELECT isodow(hour) AS weekday, hour(hour) AS clock, median(orders)::DOUBLE AS expected FROM counted GROUP BY ALL),
spreads AS (SELECT weekday, clock, any_value(expected) AS expected, median(abs(orders - expected))::DOUBLE AS spread
  FROM counted JOIN medians ON weekday = isodow(hour) AND clock = hour(hour) GROUP BY ALL)
SELECT hour, orders, expected, spread, CASE WHEN orders - expected > 6 * greatest(spread, 1) THEN 'high'
  WHEN expected - orders > 6 * greatest(spread, 1) THEN 'low' END AS anomaly
FROM counted JOIN spreads ON weekday = isodow(hour) AND clock = hour(hour)"""
