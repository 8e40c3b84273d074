"""Order and alert activity: daily and hourly series, buyer profiles, alert timing,
distributions, rule gaps and amount outliers.

Joins between the histories are always on ``orderId`` or ``userId`` after at least one
side has been reduced to one row per key.  They are plain equi-joins, which adaptive
execution turns into broadcast joins when the reduced side turns out small.  It cannot split a
skewed partition whose other side comes straight from an aggregate, so where all orders of a
buyer meet (:func:`order_total_outliers`), the reduced side is written out first.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.numbers import exact_mean_2dp, exact_mean_sql, percentage
from orderlens.functions.timestamps import decode_time_parts_sql, folder_date, utc_date, utc_hour
from orderlens.operators.order_state import CREATING_EVENTS_SQL, creating_events
from orderlens.operators.reasons import distinct_reasons
from orderlens.schemas import AMOUNT_LIMIT, CREATED, ITEMS_LIMIT
from orderlens.sources.workspace import new_run_folder


def alerted_order_ids(alerts: DataFrame) -> DataFrame:
    """Distinct non-null order ids named by alerts."""
    return alerts.where(F.col("orderId").isNotNull()).select("orderId").distinct()


def daily_order_metrics(orders: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per creation day: events, distinct orders, alerted orders, alert share, mean amount."""
    per_order = (
        orders.where(F.col("createdAt").isNotNull())
        .groupBy(utc_date(F.col("createdAt")).alias("day"), "orderId")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("total").alias("amount"),
            F.count("total").alias("amounts"),
        )
    )
    flagged = per_order.join(
        alerted_order_ids(alerts).withColumn("alerted", F.lit(1)), "orderId", "left"
    )
    return (
        flagged.groupBy("day")
        .agg(
            F.sum("rows").alias("orderEvents"),
            F.count("orderId").alias("distinctOrders"),
            F.count(F.when(F.col("orderId").isNotNull(), F.col("alerted"))).alias("alertedOrders"),
            F.sum("amount").alias("amount"),
            F.sum("amounts").alias("amounts"),
        )
        .select(
            "day", "orderEvents", "distinctOrders", "alertedOrders",
            percentage(F.col("alertedOrders"), F.col("distinctOrders")).alias("alertPercentage"),
            exact_mean_2dp(F.col("amount"), F.col("amounts")).alias("averageTotal"),
        )
    )


def rolling_7day_alert_rate(daily: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day alert share per day of ``daily_order_metrics``.

    Each day's counts are copied forward to the next ``days - 1`` days and summed per
    target day, so no single task has to hold the whole series.
    """
    spread = daily.select(
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("offset"),
        "day", "distinctOrders", "alertedOrders",
    ).select(
        F.date_add("day", F.col("offset")).alias("day"),
        (F.col("offset") == 0).alias("present"),
        "distinctOrders", "alertedOrders",
    )
    return (
        spread.groupBy("day")
        .agg(
            F.max("present").alias("present"),
            F.sum("distinctOrders").alias("orders7"),
            F.sum("alertedOrders").alias("alerted7"),
        )
        .where("present")
        .select("day", "orders7", "alerted7", percentage(F.col("alerted7"), F.col("orders7")).alias("rate7"))
    )


def user_alert_profile(orders: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per buyer: distinct orders, largest amount, alert rows, alerted orders, alerted share."""
    placed = (
        orders.where(F.col("userId").isNotNull())
        .groupBy("userId")
        .agg(F.count_distinct("orderId").alias("orders"), F.max("total").alias("maxTotal"))
    )
    raised = (
        alerts.where(F.col("userId").isNotNull())
        .groupBy("userId")
        .agg(F.count(F.lit(1)).alias("alerts"), F.count_distinct("orderId").alias("alertedOrders"))
    )
    joined = placed.join(raised, "userId", "full_outer")
    return joined.select(
        "userId",
        F.coalesce("orders", F.lit(0)).alias("orders"),
        "maxTotal",
        F.coalesce("alerts", F.lit(0)).alias("alerts"),
        F.coalesce("alertedOrders", F.lit(0)).alias("alertedOrders"),
        percentage(F.coalesce("alertedOrders", F.lit(0)), F.col("orders"), empty=None).alias("alertedShare"),
    )


def alerted_order_details(orders: DataFrame, alerts: DataFrame) -> DataFrame:
    """Each alert with the creating event of its order and the detection delay."""
    creation = creating_events(orders).select(
        "orderId", "createdAt", F.col("total").alias("orderTotal"), "itemCount"
    )
    lag = (F.unix_micros("detectedAt") - F.unix_micros("createdAt")) / F.lit(1_000_000.0)
    return (
        alerts.where(F.col("orderId").isNotNull())
        .select("orderId", "userId", "detectedAt", F.col("total").alias("alertTotal"), "razones")
        .join(creation, "orderId")
        .select(
            "orderId", "userId", "createdAt", "detectedAt", lag.alias("lagSeconds"),
            "orderTotal", "alertTotal", "itemCount", "razones",
        )
    )


ALERTED_ORDER_DETAIL_COLUMNS = [
    "orderId", "userId", "createdAt", "detectedAt", "lagSeconds", "orderTotal", "alertTotal", "itemCount",
]


def detection_lag_stats(details: DataFrame) -> DataFrame:
    """Per reason (counted once per alert), how soon alerts follow order creation."""
    return (
        details.where(F.col("lagSeconds").isNotNull())
        .select(F.explode(distinct_reasons(F.col("razones"))).alias("razon"), "lagSeconds")
        .groupBy("razon")
        .agg(
            F.count(F.lit(1)).alias("alerts"),
            F.min("lagSeconds").alias("minLagSeconds"),
            F.avg("lagSeconds").alias("avgLagSeconds"),
            F.max("lagSeconds").alias("maxLagSeconds"),
        )
    )


def alert_detection_sla(orders: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per creation day, how many alerted orders were first detected within ten minutes.

    An order is created at the earliest time of its CREATED events.  Orders without a creation or
    detection time are left out.
    """
    found = alerts.where("orderId IS NOT NULL").groupBy("orderId").agg(F.min("detectedAt").alias("detectedAt"))
    made = orders.where((F.col("eventType") == CREATED) & F.col("createdAt").isNotNull())
    made = made.join(found.where("detectedAt IS NOT NULL"), "orderId").groupBy("orderId")
    made = made.agg(F.min("createdAt").alias("createdAt"), F.first("detectedAt").alias("detectedAt"))
    within = F.col("detectedAt") <= F.col("createdAt") + F.expr("INTERVAL 10 MINUTES")
    days = made.groupBy(utc_date(F.col("createdAt")).alias("day")).agg(
        F.count("*").alias("alertedOrders"), F.count_if(within).alias("withinTenMinutes")
    )
    return days.withColumn("withinShare", F.round(F.col("withinTenMinutes") / F.col("alertedOrders") * 100, 2))


def missed_rule_orders(stored_orders: DataFrame, alerts: DataFrame) -> DataFrame:
    """Distinct CREATED rows that meet an alert rule but whose order has no alert."""
    limit = F.lit(AMOUNT_LIMIT).cast("decimal(18,2)")
    qualifies = F.coalesce(F.col("total") > limit, F.lit(False)) | F.coalesce(
        F.col("itemCount") >= ITEMS_LIMIT, F.lit(False)
    )
    created = (
        stored_orders.where((F.col("eventType") == CREATED) & F.col("orderId").isNotNull() & qualifies)
        .distinct()
    )
    return created.join(alerted_order_ids(alerts), "orderId", "left_anti").select(
        "orderId", "userId", "total", "itemCount"
    )


def order_total_histogram(orders: DataFrame, band: int = 100) -> DataFrame:
    """Rows and exact amount per band of ``band`` (the band holds [start, start + band))."""
    start = (F.floor(F.col("total") / band) * band).cast("bigint")
    return (
        orders.where(F.col("total").isNotNull())
        .groupBy(start.alias("bandStart"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total").cast("decimal(28,2)").alias("amount"))
    )


def item_count_distribution(orders: DataFrame) -> DataFrame:
    """Rows per basket size, a null size being its own value."""
    return orders.groupBy("itemCount").agg(F.count(F.lit(1)).alias("orders"))


def hourly_order_volume(orders: DataFrame) -> DataFrame:
    """Rows and exact amount per UTC hour of creation."""
    return (
        orders.where(F.col("createdAt").isNotNull())
        .groupBy(utc_hour(F.col("createdAt")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total").cast("decimal(28,2)").alias("amount"))
    )


def order_total_outliers(stored_orders: DataFrame, min_orders: int = 5, sigmas: float = 3.0) -> DataFrame:
    """Distinct CREATED rows whose amount is above the buyer's mean + ``sigmas`` deviations."""
    created = (
        stored_orders.where(
            (F.col("eventType") == CREATED) & F.col("userId").isNotNull() & F.col("total").isNotNull()
        )
        .distinct()
        .select("orderId", "userId", "total")
    )
    stats = (
        created.groupBy("userId")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(F.col("total").cast("double")).alias("userMean"),
            F.stddev_samp(F.col("total").cast("double")).alias("userStddev"),
        )
        .where(F.col("n") >= min_orders)
    )
    # Read from a file, they have no partitioning that would keep a hot buyer's orders in one task.
    spark, path = created.sparkSession, new_run_folder(created.sparkSession, "buyer-spending")
    stats.write.parquet(path)
    return (
        created.join(spark.read.parquet(path), "userId")
        .where(F.col("total").cast("double") > F.col("userMean") + sigmas * F.col("userStddev"))
        .select("orderId", "userId", "total", "userMean", "userStddev")
    )


def backtest_alert_rules(orders: DataFrame, alerts: DataFrame, amounts: tuple = (300, 400, 500, 600, 800), items: tuple = (6, 8, 10, 12)) -> DataFrame:
    """How many created orders each pair of thresholds flags, and how many of them were alerted.

    A setting flags an order with an amount above the first or a basket size from the second threshold up.
    There is a row for each pair, also without any order.
    """
    created = orders.where((F.col("eventType") == CREATED) & F.col("orderId").isNotNull())
    created = created.groupBy("orderId").agg(F.max("total").alias("total"), F.max("itemCount").alias("itemCount"))
    labeled = created.join(alerted_order_ids(alerts).withColumn("alerted", F.lit(True)), "orderId", "left")
    alerted = F.coalesce("alerted", F.lit(False))

    def outcome(amount: int, size: int):
        flagged = F.coalesce(F.col("total") > amount, F.lit(False)) | F.coalesce(F.col("itemCount") >= size, F.lit(False))
        return F.struct(
            F.lit(amount).cast("decimal(18,2)").alias("amountThreshold"), F.lit(size).alias("itemThreshold"),
            F.count_if(flagged).alias("flaggedOrders"), F.count_if(flagged & alerted).alias("flaggedAlerted"),
            F.count_if(~flagged & alerted).alias("alertedNotFlagged"),
        )

    return labeled.agg(F.array(*[outcome(a, s) for a in amounts for s in items]).alias("settings")).select(F.inline("settings"))


def alerts_per_order(alerts: DataFrame) -> DataFrame:
    """Alert rows per order id, its first detection and its distinct detection times."""
    return (
        alerts.where(F.col("orderId").isNotNull())
        .groupBy("orderId")
        .agg(
            F.count(F.lit(1)).alias("alertCount"),
            F.min("detectedAt").alias("firstDetectedAt"),
            F.count_distinct("detectedAt").alias("distinctDetections"),
        )
    )



def reason_share_by_amount_band(alerts: DataFrame, band: int = 100) -> DataFrame:
    """Per amount band of the alert, how many alerts carry each reason and their share.

    A reason repeated inside one alert counts once for it; ``bandAlerts`` counts every
    alert with a non-null amount in the band, and ``share`` is
    ``(alerts / bandAlerts) * 100`` rounded half up to two decimals.  It shows where each
    fraud rule fires across the spending range.
    """
    start = (F.floor(F.col("total") / band) * band).cast("bigint")
    # Each alert contributes one null marker (counted as the band's alerts) and each of
    # its distinct reasons, so a single pass yields both counts.
    reasons = F.coalesce(distinct_reasons(F.col("razones")), F.array().cast("array<string>"))
    marked = F.concat(F.array(F.lit(None).cast("string")), reasons)
    counts = (
        alerts.where(F.col("total").isNotNull())
        .select(start.alias("bandStart"), F.explode(marked).alias("razon"))
        .groupBy("bandStart", "razon")
        .agg(F.count(F.lit(1)).alias("alerts"))
    )
    per_band = Window.partitionBy("bandStart")
    return (
        counts.withColumn("bandAlerts", F.max(F.when(F.col("razon").isNull(), F.col("alerts"))).over(per_band))
        .where(F.col("razon").isNotNull())
        .select(
            "bandStart", "razon", "alerts", "bandAlerts",
            percentage(F.col("alerts"), F.col("bandAlerts")).alias("share"),
        )
    )


def daily_storage_backlog(orders_with_folder: DataFrame, alerts_with_folder: DataFrame) -> DataFrame:
    """Per history and UTC storage day: events stored, how many were filed under an
    earlier day folder, and the largest gap in days between folder and storage day.

    It sizes the reprocessing that late deliveries cause for day-partitioned jobs.
    """
    def backlog(df: DataFrame, source: str) -> DataFrame:
        stored_day = utc_date(F.col("storedAt"))
        gap = F.datediff(stored_day, folder_date(F.col("year"), F.col("month"), F.col("day")))
        return (
            df.where(F.col("storedAt").isNotNull())
            .select(stored_day.alias("storedDay"), gap.alias("gap"))
            .groupBy("storedDay")
            .agg(
                F.count(F.lit(1)).alias("events"),
                F.count(F.when(F.col("gap") > 0, 1)).alias("filedEarlier"),
                F.coalesce(F.max(F.when(F.col("gap") > 0, F.col("gap"))), F.lit(0)).alias("maxLagDays"),
            )
            .select(F.lit(source).alias("source"), "storedDay", "events", "filedEarlier", "maxLagDays")
        )

    return backlog(orders_with_folder, "order_events").unionByName(backlog(alerts_with_folder, "alert_events"))

# Reference SQL (DuckDB) for the reports above.
_CREATED_AT = decode_time_parts_sql("createdAt")
_DETECTED_AT = decode_time_parts_sql("detectedAt")
_ROUND2 = "round(({x})::VARCHAR::DECIMAL(38,18), 2)::DOUBLE"

DAILY_ORDER_METRICS_SQL = (
    "WITH d AS (SELECT ts::DATE AS day, orderId, total FROM "
    f" (SELECT *, {_CREATED_AT} AS ts FROM order_events) WHERE ts IS NOT NULL), "
    "al AS (SELECT DISTINCT orderId FROM alert_events WHERE orderId IS NOT NULL), "
    "g AS (SELECT day, count(*) AS orderEvents, count(DISTINCT orderId) AS distinctOrders, "
    " count(DISTINCT orderId) FILTER (WHERE orderId IN (SELECT orderId FROM al)) AS alertedOrders, "
    f" {exact_mean_sql('sum(total)', 'count(total)', 2)} AS averageTotal FROM d GROUP BY day) "
    "SELECT day, orderEvents, distinctOrders, alertedOrders, "
    "coalesce(" + _ROUND2.format(x="(alertedOrders::DOUBLE / nullif(distinctOrders, 0)::DOUBLE) * 100.0")
    + ", 0.0) AS alertPercentage, averageTotal FROM g"
)
ROLLING_7DAY_ALERT_RATE_SQL = (
    "WITH m AS (" + DAILY_ORDER_METRICS_SQL + ") "
    "SELECT a.day, sum(b.distinctOrders)::BIGINT AS orders7, sum(b.alertedOrders)::BIGINT AS alerted7, "
    "coalesce(" + _ROUND2.format(
        x="(sum(b.alertedOrders)::DOUBLE / nullif(sum(b.distinctOrders), 0)::DOUBLE) * 100.0"
    ) + ", 0.0) AS rate7 "
    "FROM m a JOIN m b ON b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day GROUP BY a.day"
)
USER_ALERT_PROFILE_SQL = (
    "WITH p AS (SELECT userId, count(DISTINCT orderId) AS orders, max(total) AS maxTotal "
    " FROM order_events WHERE userId IS NOT NULL GROUP BY userId), "
    "r AS (SELECT userId, count(*) AS alerts, count(DISTINCT orderId) AS alertedOrders "
    " FROM alert_events WHERE userId IS NOT NULL GROUP BY userId) "
    "SELECT coalesce(p.userId, r.userId) AS userId, coalesce(p.orders, 0) AS orders, p.maxTotal, "
    "coalesce(r.alerts, 0) AS alerts, coalesce(r.alertedOrders, 0) AS alertedOrders, "
    + _ROUND2.format(x="(coalesce(r.alertedOrders, 0)::DOUBLE / nullif(p.orders, 0)::DOUBLE) * 100.0")
    + " AS alertedShare FROM p FULL OUTER JOIN r USING (userId)"
)
_DETAILS_SQL = (
    f"SELECT a.orderId, a.userId, c.createdAt, {_DETECTED_AT} AS detectedAt, "
    f"(epoch_us({_DETECTED_AT}) - epoch_us(c.createdAt)) / 1000000.0 AS lagSeconds, "
    "c.total AS orderTotal, a.total AS alertTotal, c.itemCount, a.razones "
    "FROM alert_events a JOIN creating c USING (orderId)"
)
ALERTED_ORDER_DETAILS_SQL = (
    f"WITH {CREATING_EVENTS_SQL} SELECT orderId, userId, createdAt, detectedAt, lagSeconds, orderTotal, "
    f"alertTotal, itemCount FROM ({_DETAILS_SQL})"
)
DETECTION_LAG_STATS_SQL = (
    f"WITH {CREATING_EVENTS_SQL}, d AS (SELECT row_number() OVER () AS rid, * FROM ({_DETAILS_SQL}) "
    " WHERE lagSeconds IS NOT NULL), "
    "r AS (SELECT DISTINCT rid, lagSeconds, razon FROM (SELECT rid, lagSeconds, unnest(razones) AS razon FROM d) "
    " WHERE razon IS NOT NULL) "
    "SELECT razon, count(*) AS alerts, min(lagSeconds) AS minLagSeconds, avg(lagSeconds) AS avgLagSeconds, "
    "max(lagSeconds) AS maxLagSeconds FROM r GROUP BY razon"
)
ALERT_DETECTION_SLA_SQL = (
    f"WITH c AS (SELECT orderId, min({_CREATED_AT}) AS c FROM order_events WHERE eventType = 'CREATED' GROUP BY 1), "
    f"d AS (SELECT orderId, min({_DETECTED_AT}) AS d FROM alert_events GROUP BY 1), "
    "r AS (SELECT c::DATE AS day, d <= c + INTERVAL 10 MINUTE AS within FROM c JOIN d USING (orderId) WHERE c IS NOT NULL AND d IS NOT NULL) "
    "SELECT day, count(*) AS alertedOrders, count(*) FILTER (within) AS withinTenMinutes, "
    "round(count(*) FILTER (within) / count(*) * 100, 2) AS withinShare FROM r GROUP BY day"
)
MISSED_RULE_ORDERS_SQL = (
    "SELECT orderId, userId, total, itemCount FROM (SELECT DISTINCT * FROM order_events "
    " WHERE eventType = 'CREATED' AND orderId IS NOT NULL AND (total > 500.00 OR itemCount >= 8)) "
    "WHERE orderId NOT IN (SELECT orderId FROM alert_events WHERE orderId IS NOT NULL)"
)
ORDER_TOTAL_HISTOGRAM_SQL = (
    "SELECT (floor(total / 100) * 100)::BIGINT AS bandStart, count(*) AS orders, "
    "sum(total)::DECIMAL(28,2) AS amount FROM order_events WHERE total IS NOT NULL GROUP BY 1"
)
ITEM_COUNT_DISTRIBUTION_SQL = "SELECT itemCount, count(*) AS orders FROM order_events GROUP BY itemCount"
HOURLY_ORDER_VOLUME_SQL = (
    f"SELECT date_trunc('hour', ts) AS hour, count(*) AS orders, sum(total)::DECIMAL(28,2) AS amount "
    f"FROM (SELECT {_CREATED_AT} AS ts, total FROM order_events) WHERE ts IS NOT NULL GROUP BY 1"
)
ORDER_TOTAL_OUTLIERS_SQL = (
    "WITH c AS (SELECT DISTINCT * FROM order_events WHERE eventType = 'CREATED' AND userId IS NOT NULL "
    " AND total IS NOT NULL), "
    "s AS (SELECT userId, avg(total::DOUBLE) AS userMean, stddev_samp(total::DOUBLE) AS userStddev "
    " FROM c GROUP BY userId HAVING count(*) >= 5) "
    "SELECT c.orderId, c.userId, c.total, s.userMean, s.userStddev FROM c JOIN s USING (userId) "
    "WHERE c.total::DOUBLE > s.userMean + 3 * s.userStddev"
)
ALERTS_PER_ORDER_SQL = (
    f"SELECT orderId, count(*) AS alertCount, min({_DETECTED_AT}) AS firstDetectedAt, "
    f"count(DISTINCT {_DETECTED_AT}) AS distinctDetections FROM alert_events "
    "WHERE orderId IS NOT NULL GROUP BY orderId"
)
REASON_SHARE_BY_AMOUNT_BAND_SQL = (
    "WITH a AS (SELECT row_number() OVER () AS rid, (floor(total / 100) * 100)::BIGINT AS bandStart, razones "
    " FROM alert_events WHERE total IS NOT NULL), "
    "t AS (SELECT bandStart, count(*) AS bandAlerts FROM a GROUP BY bandStart), "
    "r AS (SELECT DISTINCT rid, bandStart, razon FROM (SELECT rid, bandStart, unnest(razones) AS razon FROM a) "
    " WHERE razon IS NOT NULL), "
    "c AS (SELECT bandStart, razon, count(*) AS alerts FROM r GROUP BY 1, 2) "
    "SELECT c.bandStart, c.razon, c.alerts, t.bandAlerts, "
    + _ROUND2.format(x="(c.alerts::DOUBLE / t.bandAlerts::DOUBLE) * 100.0")
    + " AS share FROM c JOIN t USING (bandStart)"
)


def _backlog_sql(table: str) -> str:
    folder = "try_cast(printf('%04d-%02d-%02d', year, month, day) AS DATE)"
    return (
        f"SELECT '{table}' AS source, storedDay, count(*) AS events, count(*) FILTER (WHERE gap > 0) AS filedEarlier, "
        "coalesce(max(gap) FILTER (WHERE gap > 0), 0)::INTEGER AS maxLagDays FROM ("
        f" SELECT (storedAt AT TIME ZONE 'UTC')::DATE AS storedDay, "
        f" datediff('day', {folder}, (storedAt AT TIME ZONE 'UTC')::DATE) AS gap FROM {table} "
        " WHERE storedAt IS NOT NULL) GROUP BY storedDay"
    )


DAILY_STORAGE_BACKLOG_SQL = _backlog_sql("order_events") + " UNION ALL " + _backlog_sql("alert_events")

BACKTEST_ALERT_RULES_SQL = (
    "WITH o AS (SELECT orderId, max(total) AS total, max(itemCount) AS itemCount FROM order_events "
    " WHERE eventType = 'CREATED' AND orderId IS NOT NULL GROUP BY 1), "
    "f AS (SELECT a, s, o.orderId IN (SELECT orderId FROM alert_events WHERE orderId IS NOT NULL) AS alerted, "
    " coalesce(total > a, false) OR coalesce(itemCount >= s, false) AS flagged "
    " FROM (SELECT unnest([300, 400, 500, 600, 800]) AS a), (SELECT unnest([6, 8, 10, 12]) AS s), o) "
    "SELECT a::DECIMAL(18,2) AS amountThreshold, s AS itemThreshold, count_if(flagged) AS flaggedOrders, "
    "count_if(flagged AND alerted) AS flaggedAlerted, count_if(NOT flagged AND alerted) AS alertedNotFlagged FROM f GROUP BY ALL"
)
