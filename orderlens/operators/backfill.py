"""The report summary of every past day."""

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from orderlens.functions.numbers import exact_mean, exact_mean_sql, percentage, round_half_up

FOLDER = ("year", "month", "day")


def daily_report_summaries(orders: DataFrame, alerts: DataFrame) -> DataFrame:
    """For each day folder of either history, the report summary over it and all earlier folders.

    Each alerted order is reduced to the first folder that names it, so distinct orders need only
    be counted by day and added up.  Both histories are read and aggregated once.
    """
    none = F.lit(None)
    first_alert = alerts.groupBy("orderId").agg(F.min(F.struct(*FOLDER)).alias("first")).select("first.*")
    parts = [
        orders.select(*FOLDER, F.lit("order").alias("kind"), "total", F.col("itemCount").cast("long").alias("items")),
        alerts.select(*FOLDER, F.lit("alert"), none, none),
        first_alert.select(*FOLDER, F.lit("first alert"), none, none),
    ]
    both = parts[0].union(parts[1]).union(parts[2])
    counts = [F.count(F.when(F.col("kind") == kind, 1)).alias(kind) for kind in ("order", "alert", "first alert")]
    sums = [f(column).alias(f"{name} {column}") for column in ("total", "items") for name, f in (("sum", F.sum), ("count", F.count))]
    by_day = both.groupBy(*FOLDER).agg(*counts, *sums)
    # One row for each day of history, so a single ordered window is small.
    so_far = W.orderBy(*FOLDER).rowsBetween(W.unboundedPreceding, 0)
    total = {name: F.sum(f"`{name}`").over(so_far) for name in by_day.columns[3:]}
    running = by_day.select(*FOLDER, *[column.alias(name) for name, column in total.items()])
    mean_total = exact_mean(F.col("sum total"), F.col("count total"), 6)
    mean_items = F.try_divide(F.col("sum items").cast("double"), F.col("count items"))
    return running.select(
        *FOLDER,
        F.col("order").alias("totalOrders"),
        F.col("alert").alias("totalAlerts"),
        percentage(F.col("first alert"), F.col("order")).alias("percentageOrdersWithAlerts"),
        F.coalesce(round_half_up(mean_total), F.lit(0.0)).alias("averageOrderTotal"),
        F.coalesce(round_half_up(mean_items), F.lit(0.0)).alias("averageItemCount"),
    )


# Reference SQL (DuckDB): every day's summary from all rows up to that day.
_ROUND2 = "coalesce(round(({x})::VARCHAR::DECIMAL(38,18), 2)::DOUBLE, 0.0)"
DAILY_REPORT_SUMMARIES_SQL = f"""
WITH days AS (SELECT year, month, day FROM order_events UNION SELECT year, month, day FROM alert_events),
o AS (SELECT d.year, d.month, d.day, count(e.year) AS n, {_ROUND2.format(x=exact_mean_sql("sum(total)", "count(total)", 6))} AS total,
    {_ROUND2.format(x="avg(itemCount)::DOUBLE")} AS items
  FROM days d LEFT JOIN order_events e ON (e.year, e.month, e.day) <= (d.year, d.month, d.day) GROUP BY ALL),
a AS (SELECT d.year, d.month, d.day, count(e.year) AS n,
    count(DISTINCT orderId) + coalesce(bool_or(orderId IS NULL AND e.year IS NOT NULL), false)::BIGINT AS alerted
  FROM days d LEFT JOIN alert_events e ON (e.year, e.month, e.day) <= (d.year, d.month, d.day) GROUP BY ALL)
SELECT year, month, day, o.n AS totalOrders, a.n AS totalAlerts,
  {_ROUND2.format(x="(alerted::DOUBLE / nullif(o.n, 0)::DOUBLE) * 100.0")} AS percentageOrdersWithAlerts,
  total AS averageOrderTotal, items AS averageItemCount
FROM o JOIN a USING (year, month, day)"""
