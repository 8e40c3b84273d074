"""Ranked reports: global top-k and top-k per day.

Global rankings are ``orderBy(...).limit(n)``, which Spark plans as a per-partition
top-k followed by a merge of k rows per partition (``TakeOrderedAndProject``): no full
sort and no single-task bottleneck.  Per-day rankings filter a ``row_number`` window
by ``rank <= n``; Spark then inserts a partial per-group limit before the shuffle, so
each day's task receives at most n rows from every input partition.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.timestamps import decode_time_parts_sql, utc_date
from orderlens.operators.metrics import alerts_per_user
from orderlens.schemas import CREATED

DEFAULT_TOP_N = 10

# Amount descending (nulls last), then order id ascending (nulls first); the buyer and
# creation time only fix the order of rows that tie on both.
def _total_order() -> list:
    return [
        F.desc_nulls_last("total"), F.asc_nulls_first("orderId"), F.asc_nulls_first("userId"),
        F.asc_nulls_first("createdAt"),
    ]


def resolve_top_n(value) -> int:
    """A positive integer top-N; a missing, non-numeric or non-positive value means 10."""
    try:
        n = int(str(value).strip())
    except (TypeError, ValueError):
        return DEFAULT_TOP_N
    return n if n > 0 else DEFAULT_TOP_N


def top_users_by_alerts(alerts: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Buyers with the most alert rows; ties go to the lower id, a null id first."""
    return (
        alerts_per_user(alerts)
        .orderBy(F.desc("alertCount"), F.asc_nulls_first("userId"))
        .limit(top_n)
    )


def highest_order_totals(orders: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """The largest typed order rows by amount (nulls last); ties go to the lower order id."""
    return (
        orders.select("orderId", "userId", "total", "createdAt")
        .orderBy(*_total_order())
        .limit(top_n)
    )


def daily_top_users_by_alerts(alerts: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Per detection day (UTC), buyers ranked by that day's alert rows."""
    per_user = (
        alerts.where(F.col("detectedAt").isNotNull())
        .groupBy(utc_date(F.col("detectedAt")).alias("day"), "userId")
        .agg(F.count(F.lit(1)).alias("alertCount"))
    )
    order = Window.partitionBy("day").orderBy(F.desc("alertCount"), F.asc_nulls_first("userId"))
    return (
        per_user.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top_n)
        .select("day", "rank", "userId", "alertCount")
    )


def highest_totals_per_day(orders: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Per creation day (UTC), the largest order rows by amount."""
    order = Window.partitionBy("day").orderBy(*_total_order())
    return (
        orders.where(F.col("createdAt").isNotNull())
        .select(utc_date(F.col("createdAt")).alias("day"), "orderId", "userId", "total", "createdAt")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top_n)
        .select("day", "rank", "orderId", "userId", "total", "createdAt")
    )


def top_users_by_spend(stored_orders: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Buyers with the largest spend over their distinct CREATED rows."""
    created = stored_orders.where((F.col("eventType") == CREATED) & F.col("userId").isNotNull()).distinct()
    return (
        created.groupBy("userId")
        .agg(F.sum("total").alias("spend"), F.count_distinct("orderId").alias("orders"))
        .orderBy(F.desc_nulls_last("spend"), F.asc("userId"))
        .limit(top_n)
    )


# Reference SQL (DuckDB) for the rankings, with topN = 10.
TOP_USERS_BY_ALERTS_SQL = (
    "SELECT userId, count(*) AS alertCount FROM alert_events GROUP BY userId "
    "ORDER BY alertCount DESC, userId ASC NULLS FIRST LIMIT 10"
)
HIGHEST_ORDER_TOTALS_SQL = (
    f"SELECT orderId, userId, total, {decode_time_parts_sql('createdAt')} AS createdAt "
    "FROM order_events ORDER BY total DESC NULLS LAST, orderId ASC NULLS FIRST, userId ASC NULLS FIRST, "
    "createdAt ASC NULLS FIRST LIMIT 10"
)
HIGHEST_TOTALS_PER_DAY_SQL = (
    "SELECT day, rank, orderId, userId, total, createdAt FROM ("
    " SELECT createdAt::DATE AS day, orderId, userId, total, createdAt, row_number() OVER (PARTITION BY "
    "  createdAt::DATE ORDER BY total DESC NULLS LAST, orderId ASC NULLS FIRST, userId ASC NULLS FIRST, "
    "  createdAt ASC NULLS FIRST)::INTEGER AS rank FROM ("
    f"  SELECT orderId, userId, total, {decode_time_parts_sql('createdAt')} AS createdAt FROM order_events) "
    " WHERE createdAt IS NOT NULL) WHERE rank <= 10"
)
DAILY_TOP_USERS_BY_ALERTS_SQL = (
    "SELECT day, rank, userId, alertCount FROM ("
    " SELECT day, userId, alertCount, row_number() OVER (PARTITION BY day "
    "  ORDER BY alertCount DESC, userId ASC NULLS FIRST)::INTEGER AS rank FROM ("
    f"  SELECT ({decode_time_parts_sql('detectedAt')})::DATE AS day, userId, count(*) AS alertCount "
    f"  FROM alert_events WHERE {decode_time_parts_sql('detectedAt')} IS NOT NULL GROUP BY 1, 2)) "
    "WHERE rank <= 10"
)
TOP_USERS_BY_SPEND_SQL = (
    "SELECT userId, sum(total)::DECIMAL(28,2) AS spend, count(DISTINCT orderId) AS orders "
    "FROM (SELECT DISTINCT * FROM order_events WHERE eventType = 'CREATED' AND userId IS NOT NULL) "
    "GROUP BY userId ORDER BY spend DESC NULLS LAST, userId ASC LIMIT 10"
)
