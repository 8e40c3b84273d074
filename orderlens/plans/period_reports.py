"""The report summary of any period, from one small stored summary for each day folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.numbers import exact_mean, percentage, round_half_up
from orderlens.functions.timestamps import folder_date

#: Distinct orders are estimated with 2**16 registers (64 KB at most): a standard error of 0.4 %.
REGISTER_BITS = 16


def write_day_summaries(orders: DataFrame, alerts: DataFrame, path: str) -> None:
    """Write one summary for each day folder of either history; rows whose folder is no real date are left out.

    Counts and sums can be added up, and the sketches of alerted orders merged, over any set of days.
    """
    date = folder_date(F.col("year"), F.col("month"), F.col("day")).alias("date")
    none = F.lit(None)
    rows = orders.select(date, F.lit(True).alias("is_order"), "total", F.col("itemCount").cast("long").alias("items"), none.cast("long").alias("orderId"))
    rows = rows.union(alerts.select(date, F.lit(False), none, none, "orderId")).where("date IS NOT NULL")
    summaries = rows.groupBy("date").agg(
        F.count_if("is_order").alias("orders"),
        F.count_if(~F.col("is_order")).alias("alerts"),
        F.count_if(~F.col("is_order") & F.col("orderId").isNull()).alias("unnamed"),
        F.sum("total").alias("total"), F.count("total").alias("totals"),
        F.sum("items").alias("items"), F.count("items").alias("item_counts"),
        F.hll_sketch_agg("orderId", REGISTER_BITS).alias("alerted"),
    )
    summaries.write.mode("overwrite").parquet(path)


def report_for_periods(spark: SparkSession, path: str, spans: Sequence[int]) -> DataFrame:
    """The report summary over the last ``spans`` days up to each day, from the summaries stored in ``path`` alone.

    Everything is exact but the number of alerted orders; alerts without an order id count as one order.
    """
    stored = spark.read.parquet(path)
    periods = stored.select(F.col("date").alias("lastDay"), F.explode(F.array(*map(F.lit, spans))).alias("days"))
    covered = periods.select("*", F.explode(F.sequence(F.lit(0), F.col("days") - 1)).alias("back")).select("lastDay", "days", F.date_sub("lastDay", F.col("back")).alias("date"))
    sums = [F.sum(c).alias(c) for c in ("orders", "alerts", "unnamed", "total", "totals", "items", "item_counts")]
    found = covered.join(stored, "date").groupBy("lastDay", "days").agg(*sums, F.hll_sketch_estimate(F.hll_union_agg("alerted")).alias("named"))
    found = found.withColumn("ordersWithAlerts", F.col("named") + (F.col("unnamed") > 0).cast("long"))
    return found.select(
        "lastDay", "days", F.col("orders").alias("totalOrders"), F.col("alerts").alias("totalAlerts"), "ordersWithAlerts",
        percentage(F.col("ordersWithAlerts"), F.col("orders")).alias("percentageOrdersWithAlerts"),
        F.coalesce(round_half_up(exact_mean(F.col("total"), F.col("totals"), 6)), F.lit(0.0)).alias("averageOrderTotal"),
        F.coalesce(round_half_up(F.try_divide(F.col("items").cast("double"), F.col("item_counts"))), F.lit(0.0)).alias("averageItemCount"),
    )
