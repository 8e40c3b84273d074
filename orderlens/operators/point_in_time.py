"""What was known at a moment: the state of an order when an alert was raised, and a buyer's history when an order was placed."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from orderlens.functions.timestamps import MICROS_PER_DAY, decode_time_parts_sql, utc_hour
from orderlens.operators.order_state import ORDER_VERSION_HISTORY_SQL, order_version_history
from orderlens.schemas import CREATED


def running(rows: DataFrame, key: str, totals: dict[str, Column], total: Callable[[Column], Column], both: Callable[[Column, Column], Column], last: int = 0) -> DataFrame:
    """The rows of ``rows`` that ask (``asks``), with ``totals`` aggregated over all rows of their ``key`` up to them.

    Those of the same time (``at``) count too, unless ``last`` is -1 microsecond.  ``total`` aggregates such results and
    ``both`` combines two.
    Each hour of a key is aggregated by itself and then gets the result of the hours before it, so a key with very many
    rows is spread over tasks, and only one row for each of its hours meets in one.
    """
    hourly = rows.withColumn("hour", utc_hour(F.col("at")))
    in_hour = W.partitionBy(key, "hour").orderBy(F.unix_micros("at")).rangeBetween(W.unboundedPreceding, last)
    before = W.partitionBy(key).orderBy("hour").rowsBetween(W.unboundedPreceding, -1)
    hours = hourly.groupBy(key, "hour").agg(*[value.alias(c) for c, value in totals.items()])
    earlier = hours.select(key, "hour", *[total(F.col(c)).over(before).alias(f"earlier {c}") for c in totals])
    asking = hourly.select("*", *[value.over(in_hour).alias(f"now {c}") for c, value in totals.items()]).where("asks")
    found = asking.join(earlier, [key, "hour"])
    return found.select(*rows.columns, *[both(F.col(f"earlier {c}"), F.col(f"now {c}")).alias(c) for c in totals])


def alert_order_as_of(orders: DataFrame, alerts: DataFrame) -> DataFrame:
    """Every alert with the version of its order that was valid at detection (see ``order_version_history``).

    Alerts without an order id or a detection time, and those detected before anything of their order was stored, have no
    version.  Both histories have decoded times.
    """
    versions = order_version_history(orders).select(
        "orderId", F.col("validFrom").alias("at"), F.lit(False).alias("asks"),
        F.struct(F.col("validFrom"), "version", F.col("total").alias("orderTotal"), "itemCount").alias("state"),
        F.lit(None).cast("long").alias("userId"), F.lit(None).cast("decimal(18,2)").alias("alertTotal"),
    )
    no_state = F.lit(None).cast(versions.schema["state"].dataType).alias("state")
    asking = alerts.select("orderId", F.col("detectedAt").alias("at"), F.lit(True).alias("asks"), no_state, "userId", F.col("total").alias("alertTotal"))
    can_ask = F.col("orderId").isNotNull() & F.col("at").isNotNull()
    found = running(versions.union(asking.where(can_ask)), "orderId", {"valid": F.max("state")}, F.max, F.greatest)
    found = found.drop("state").withColumnRenamed("valid", "state")
    return found.unionByName(asking.where(~can_ask)).select("orderId", "userId", F.col("at").alias("detectedAt"), "alertTotal", "state.version", "state.orderTotal", "state.itemCount")


def buyer_history_at_order(orders: DataFrame, alerts: DataFrame) -> DataFrame:
    """Every created order with what was known of its buyer just before: earlier orders, their mean amount, and how many
    of them had been alerted by then.  ``alerted`` tells whether the order itself ever was.

    Orders without a buyer or a creation time are left out; repeated rows change nothing.  Both histories have decoded times.
    """
    created = orders.where((F.col("eventType") == CREATED) & F.col("orderId").isNotNull()).groupBy("orderId")
    created = created.agg(F.max("userId").alias("userId"), F.min("createdAt").alias("createdAt"), F.max("total").alias("total"))
    detected = alerts.where("orderId IS NOT NULL").groupBy("orderId").agg(F.min("detectedAt").alias("detectedAt"), F.lit(True).alias("alerted"))
    placed = created.where("userId IS NOT NULL AND createdAt IS NOT NULL").join(detected, "orderId", "left")
    placed = placed.withColumn("alerted", F.coalesce("alerted", F.lit(False)))


    def moment(at: Column, kind: str) -> Column:
        # Only rows that ask carry their order along.
        order = [F.when(F.lit(kind == "placed"), F.col(c)).alias(c) for c in ("orderId", "total", "alerted")]
        return F.struct(at.alias("at"), F.lit(kind == "placed").alias("asks"), F.lit(kind == "alerted").alias("alerts"), *order)

    at = F.col("createdAt")
    moments = F.array(
        moment(at, "placed"),
        moment(F.timestamp_micros(F.try_add(F.unix_micros(at), F.lit(MICROS_PER_DAY))), "over a day old"),
        # An order counts as alerted once it is both placed and detected; without a detection this time is null.
        moment(F.when(F.col("detectedAt").isNotNull(), F.greatest(at, "detectedAt")), "alerted"),
    )
    rows = placed.select("userId", F.inline(moments)).where("at IS NOT NULL")
    totals = {
        "earlierOrders": F.count_if("asks"), "old": F.count_if(~F.col("asks") & ~F.col("alerts")), "amount": F.sum("total"),
        "amounts": F.count("total"), "earlierAlerted": F.count_if("alerts"),
    }
    found = running(rows, "userId", totals, F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)), last=-1)
    return found.select(
        "orderId", "userId", F.col("at").alias("createdAt"), "total", "earlierOrders", (F.col("earlierOrders") - F.col("old")).alias("ordersLastDay"),
        F.try_divide(F.col("amount").cast("double"), F.col("amounts")).alias("earlierAverage"), "earlierAlerted", "alerted",
    )


# Reference SQL (DuckDB): each alert and each order compared with all rows of its order or buyer.
ALERT_ORDER_AS_OF_SQL = f"""
WITH versions AS ({ORDER_VERSION_HISTORY_SQL}),
alerts AS (SELECT orderId, userId, {decode_time_parts_sql("detectedAt")} AS detectedAt, total AS alertTotal FROM alert_events)
SELECT a.orderId, a.userId, detectedAt, alertTotal, version, v.total AS orderTotal, itemCount
FROM alerts a LEFT JOIN versions v ON a.orderId = v.orderId AND validFrom <= detectedAt AND (validTo > detectedAt OR validTo IS NULL)"""

BUYER_HISTORY_AT_ORDER_SQL = f"""
WITH created AS (SELECT orderId, max(userId) AS userId, min({decode_time_parts_sql("createdAt")}) AS createdAt, max(total) AS total
  FROM order_events WHERE eventType = 'CREATED' AND orderId IS NOT NULL GROUP BY orderId),
detected AS (SELECT orderId, min({decode_time_parts_sql("detectedAt")}) AS detectedAt, true AS alerted
  FROM alert_events WHERE orderId IS NOT NULL GROUP BY orderId),
placed AS (SELECT * FROM created LEFT JOIN detected USING (orderId) WHERE userId IS NOT NULL AND createdAt IS NOT NULL)
SELECT o.orderId, o.userId, o.createdAt, o.total, count(e.orderId) AS earlierOrders,
  count(e.orderId) FILTER (e.createdAt >= o.createdAt - INTERVAL 24 HOUR) AS ordersLastDay, avg(e.total::DOUBLE) AS earlierAverage,
  count(e.orderId) FILTER (e.detectedAt < o.createdAt) AS earlierAlerted, coalesce(o.alerted, false) AS alerted
FROM placed o LEFT JOIN placed e ON e.userId = o.userId AND e.createdAt < o.createdAt GROUP BY ALL"""
