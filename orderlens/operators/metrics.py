"""Report summary metrics: counts, alert percentage and averages.

Orders and alerts are never joined: the alert percentage divides the number of distinct
alerted order ids (a null id counting as one value) by the number of stored order rows,
so it may exceed 100.  The summary is computed in a single job: both histories are
projected to a common shape, unioned and aggregated once, which scans each input once
and needs no join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numbers import exact_mean_sql, percentage, round_half_up


def total_orders(orders: DataFrame) -> DataFrame:
    """Number of stored order rows, any event type, repeats and all-null rows included."""
    return orders.agg(F.count(F.lit(1)).alias("totalOrders"))


def total_alerts(alerts: DataFrame) -> DataFrame:
    """Number of stored alert rows."""
    return alerts.agg(F.count(F.lit(1)).alias("totalAlerts"))


def orders_with_alerts(alerts: DataFrame) -> DataFrame:
    """Distinct alerted order ids; a null id counts as one further value."""
    return alerts.agg(F.count_distinct(F.struct("orderId")).alias("ordersWithAlerts"))


def average_order_total(orders: DataFrame) -> DataFrame:
    """Decimal mean of non-null totals (to six places), then half up to cents as a double."""
    return orders.agg(
        F.coalesce(round_half_up(F.avg("total")), F.lit(0.0)).alias("averageOrderTotal")
    )


def average_item_count(orders: DataFrame) -> DataFrame:
    """Mean of non-null item counts, half up to two decimals."""
    return orders.agg(
        F.coalesce(round_half_up(F.avg("itemCount")), F.lit(0.0)).alias("averageItemCount")
    )


def summary_inputs(orders: DataFrame, alerts: DataFrame) -> DataFrame:
    """Both histories in one shape (isOrder, total, itemCount, orderId), unioned, so that
    one aggregate computes every summary part."""
    order_side = orders.select(
        F.lit(True).alias("isOrder"),
        F.col("total").cast("decimal(18,2)").alias("total"),
        F.col("itemCount").cast("int").alias("itemCount"),
        F.lit(None).cast("bigint").alias("orderId"),
    )
    alert_side = alerts.select(
        F.lit(False).alias("isOrder"),
        F.lit(None).cast("decimal(18,2)").alias("total"),
        F.lit(None).cast("int").alias("itemCount"),
        F.col("orderId").cast("bigint").alias("orderId"),
    )
    return order_side.unionByName(alert_side)


def summary_counts(orders: DataFrame, alerts: DataFrame) -> DataFrame:
    """Unrounded summary parts in one row: counts, alerted orders and both averages."""
    both = summary_inputs(orders, alerts)
    is_order = F.col("isOrder")
    return both.agg(
        F.count(F.when(is_order, 1)).alias("totalOrders"),
        F.count(F.when(~is_order, 1)).alias("totalAlerts"),
        F.count_distinct(F.when(~is_order, F.struct("orderId"))).alias("ordersWithAlerts"),
        F.avg("total").alias("avgTotal"),
        F.avg("itemCount").alias("avgItemCount"),
    )


def report_summary(orders: DataFrame, alerts: DataFrame) -> DataFrame:
    """The one-row report summary; with both inputs empty it is (0, 0, 0.0, 0.0, 0.0)."""
    return summary_counts(orders, alerts).select(
        "totalOrders",
        "totalAlerts",
        percentage(F.col("ordersWithAlerts"), F.col("totalOrders")).alias("percentageOrdersWithAlerts"),
        F.coalesce(round_half_up(F.col("avgTotal")), F.lit(0.0)).alias("averageOrderTotal"),
        F.coalesce(round_half_up(F.col("avgItemCount")), F.lit(0.0)).alias("averageItemCount"),
    )


def alert_percentage(orders: DataFrame, alerts: DataFrame) -> DataFrame:
    return report_summary(orders, alerts).select("percentageOrdersWithAlerts")


def alerts_per_user(alerts: DataFrame) -> DataFrame:
    """Alert rows per buyer, a null buyer being its own group."""
    return alerts.groupBy("userId").agg(F.count(F.lit(1)).alias("alertCount"))


# Reference SQL (DuckDB) for the metrics above.
_ROUND2 = "round(({x})::VARCHAR::DECIMAL(38,18), 2)::DOUBLE"
TOTAL_ORDERS_SQL = "SELECT count(*) AS totalOrders FROM order_events"
TOTAL_ALERTS_SQL = "SELECT count(*) AS totalAlerts FROM alert_events"
ORDERS_WITH_ALERTS_SQL = (
    "SELECT (SELECT count(DISTINCT orderId) FROM alert_events) + "
    "(SELECT count(*) > 0 FROM alert_events WHERE orderId IS NULL)::BIGINT AS ordersWithAlerts"
)
AVERAGE_ORDER_TOTAL_SQL = (
    "SELECT coalesce(" + _ROUND2.format(x=exact_mean_sql("sum(total)", "count(total)", 6))
    + ", 0.0) AS averageOrderTotal FROM order_events"
)
AVERAGE_ITEM_COUNT_SQL = (
    "SELECT coalesce(" + _ROUND2.format(x="avg(itemCount)::DOUBLE") + ", 0.0) AS averageItemCount "
    "FROM order_events"
)
_PCT = (
    "coalesce(" + _ROUND2.format(x="(a.n::DOUBLE / nullif(o.n, 0)::DOUBLE) * 100.0") + ", 0.0)"
)
ALERT_PERCENTAGE_SQL = (
    f"SELECT {_PCT} AS percentageOrdersWithAlerts FROM (SELECT count(*) AS n FROM order_events) o, "
    f"({ORDERS_WITH_ALERTS_SQL.replace('AS ordersWithAlerts', 'AS n')}) a"
)
REPORT_SUMMARY_SQL = (
    "SELECT o.n AS totalOrders, t.n AS totalAlerts, "
    f"{_PCT} AS percentageOrdersWithAlerts, "
    "tot.averageOrderTotal, ic.averageItemCount "
    "FROM (SELECT count(*) AS n FROM order_events) o, (SELECT count(*) AS n FROM alert_events) t, "
    f"({ORDERS_WITH_ALERTS_SQL.replace('AS ordersWithAlerts', 'AS n')}) a, "
    f"({AVERAGE_ORDER_TOTAL_SQL}) tot, ({AVERAGE_ITEM_COUNT_SQL}) ic"
)
ALERTS_PER_USER_SQL = "SELECT userId, count(*) AS alertCount FROM alert_events GROUP BY userId"
