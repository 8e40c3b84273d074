"""Alerts of a buyer that come close together: the busiest hour, by the clock and sliding, the
shortest gap between two consecutive alerts, and review cases of alerts that follow each other.

A window per buyer would sort all alerts of a hot buyer in one task.  Here windows hold the alerts
of one buyer and clock hour; what reaches over an hour boundary is then found from one
row per hour, or from the alerts of the next hour, which are looked at with each hour.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.timestamps import MICROS_PER_HOUR, decode_time_parts_sql


def _timed(alerts: DataFrame) -> DataFrame:
    """Alerts of known buyers and times, with the ``hour`` and ``micros`` since the epoch."""
    timed = alerts.where(F.col("userId").isNotNull() & F.col("detectedAt").isNotNull())
    timed = timed.withColumn("micros", F.unix_micros("detectedAt"))
    return timed.withColumn("hour", F.floor(F.col("micros") / F.lit(MICROS_PER_HOUR)))


def _moments(alerts: DataFrame) -> DataFrame:
    """``userId``, ``hour``, ``micros`` and the number of alerts ``n`` of each moment with any."""
    return _timed(alerts).groupBy("userId", "hour", "micros").agg(F.count(F.lit(1)).alias("n"))


def buyer_alert_bursts(alerts: DataFrame) -> DataFrame:
    """Per non-null buyer with a decodable detection time: alerts, the most alerts in one UTC clock
    hour, and the shortest gap between consecutive alerts in seconds (null for a single alert)."""
    in_hour = Window.partitionBy("userId", "hour").orderBy("micros")
    gap = F.when(F.col("n") > 1, F.lit(0)).otherwise(F.col("micros") - F.lag("micros").over(in_hour))
    hours = _moments(alerts).withColumn("gap", gap).groupBy("userId", "hour").agg(
        F.sum("n").alias("n"), F.min("micros").alias("first"), F.max("micros").alias("last"), F.min("gap").alias("gap")
    )
    by_hour = Window.partitionBy("userId").orderBy("hour")
    joined = hours.withColumn("gap", F.least("gap", F.col("first") - F.lag("last").over(by_hour)))
    return joined.groupBy("userId").agg(
        F.sum("n").alias("alerts"), F.max("n").alias("busiestHourAlerts"),
        (F.min("gap") / F.lit(1_000_000.0)).alias("minGapSeconds"),
    )


def buyer_sliding_hour_alerts(alerts: DataFrame) -> DataFrame:
    """Per non-null buyer with a decodable detection time, the most alerts in any span of one hour,
    start included and end excluded, wherever it begins."""
    # A fullest span can be moved to begin at an alert, so it lies in that alert's hour and the next.
    ahead = Window.partitionBy("userId", "begun").orderBy("micros").rangeBetween(0, MICROS_PER_HOUR - 1)
    seen = _moments(alerts).withColumn("begun", F.explode(F.array(F.col("hour"), F.col("hour") - 1)))
    spans = seen.withColumn("inSpan", F.sum("n").over(ahead)).where("hour = begun")
    return spans.groupBy("userId").agg(F.max("inSpan").alias("maxAlertsInHour"))


def alert_review_cases(alerts: DataFrame, gap_hours: int = 24) -> DataFrame:
    """Group the alerts of each buyer into cases; one that follows the alert before by at most
    ``gap_hours`` (one at least) joins its case.

    An order counts once for a case, with its largest amount there.  ``razones`` lists the distinct reasons.
    """
    timed = _timed(alerts)
    by_hour = Window.partitionBy("userId").orderBy("hour")
    # The alerts of one hour are always in one case.
    hours = timed.groupBy("userId", "hour").agg(F.min("micros").alias("first"), F.max("micros").alias("last"))
    follows = F.col("first") - F.lag("last").over(by_hour) <= gap_hours * MICROS_PER_HOUR
    opened = hours.withColumn("opened", F.when(F.coalesce(follows, F.lit(False)), None).otherwise(F.col("first")))
    cases = opened.select("userId", "hour", F.last("opened", ignorenulls=True).over(by_hour).alias("opened"))
    reasons = lambda column: F.array_distinct(F.flatten(F.collect_set(column)))
    orders = timed.join(cases, ["userId", "hour"]).groupBy("userId", "opened", "orderId").agg(
        F.max("micros").alias("last"), F.count(F.lit(1)).alias("alerts"), F.max("total").alias("total"), reasons("razones").alias("razones")
    )
    return orders.groupBy("userId", "opened").agg(
        F.max("last").alias("last"), F.sum("alerts").alias("alerts"), F.count("orderId").alias("orders"),
        F.sum(F.when(F.col("orderId").isNotNull(), F.col("total"))).cast("decimal(28,2)").alias("amount"),
        F.sort_array(F.array_compact(reasons("razones"))).alias("razones"),
    ).select(
        "userId", F.timestamp_micros("opened").alias("openedAt"), F.timestamp_micros("last").alias("lastAlertAt"),
        "alerts", "orders", "amount", "razones",
    )


# Reference SQL (DuckDB).
_TIMED = (
    f"t AS (SELECT userId, {decode_time_parts_sql('detectedAt')} AS ts FROM alert_events), "
    "d AS (SELECT userId, ts FROM t WHERE userId IS NOT NULL AND ts IS NOT NULL)"
)
BUYER_ALERT_BURSTS_SQL = (
    f"WITH {_TIMED}, "
    "h AS (SELECT userId, max(n) AS busiestHourAlerts, sum(n)::BIGINT AS alerts FROM ("
    " SELECT userId, date_trunc('hour', ts) AS hr, count(*) AS n FROM d GROUP BY 1, 2) GROUP BY userId), "
    "g AS (SELECT userId, min(gap) AS minGapSeconds FROM ("
    " SELECT userId, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY userId ORDER BY ts))) / 1000000.0 AS gap "
    " FROM d) GROUP BY userId) "
    "SELECT h.userId, h.alerts, h.busiestHourAlerts, g.minGapSeconds FROM h JOIN g USING (userId)"
)
BUYER_SLIDING_HOUR_ALERTS_SQL = (
    f"WITH {_TIMED} "
    "SELECT userId, max(n) AS maxAlertsInHour FROM ("
    " SELECT userId, count(*) OVER (PARTITION BY userId ORDER BY epoch_us(ts)"
    " RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) AS n FROM d) GROUP BY userId"
)
ALERT_REVIEW_CASES_SQL = (
    f"WITH t AS (SELECT *, {decode_time_parts_sql('detectedAt')} AS ts FROM alert_events), "
    "d AS (SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 24 HOUR, true) AS opens FROM t "
    " WHERE userId IS NOT NULL AND ts IS NOT NULL WINDOW w AS (PARTITION BY userId ORDER BY ts)), "
    "c AS (SELECT *, sum(opens::INT) OVER (PARTITION BY userId ORDER BY ts RANGE UNBOUNDED PRECEDING) AS k FROM d), "
    "o AS (SELECT userId, k, sum(total) AS amount FROM (SELECT userId, k, orderId, max(total) AS total FROM c "
    " WHERE orderId IS NOT NULL GROUP BY ALL) GROUP BY ALL), "
    "r AS (SELECT userId, k, list_sort(list(DISTINCT razon)) AS razones FROM (SELECT userId, k, unnest(razones) AS razon FROM c) "
    " WHERE razon IS NOT NULL GROUP BY ALL), "
    "s AS (SELECT userId, k, min(ts) AS openedAt, max(ts) AS lastAlertAt, count(*) AS alerts, count(DISTINCT orderId) AS orders "
    " FROM c GROUP BY ALL) "
    "SELECT userId, openedAt, lastAlertAt, alerts, orders, amount::DECIMAL(28,2) AS amount, coalesce(razones, []) AS razones "
    "FROM s LEFT JOIN o USING (userId, k) LEFT JOIN r USING (userId, k)"
)
