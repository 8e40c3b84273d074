"""Alert reasons: unnesting, frequencies, co-occurrence, rule tagging and rule audits.

Reasons are compared verbatim: case, white space and Unicode form all matter.  Every
operator here unnests arrays with built-in generators and aggregates with partial
(map-side) aggregation, so a hot reason or buyer is counted per partition first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.draws import uniform
from orderlens.functions.timestamps import decode_time_parts_sql, utc_date
from orderlens.schemas import (
    AMOUNT_LIMIT,
    AMOUNT_REASON,
    ITEMS_LIMIT,
    ITEMS_REASON,
    PATTERN_REASON,
    PATTERN_SHARE,
)


def explode_reasons(alerts: DataFrame) -> DataFrame:
    """One row per non-null reason element of each alert row."""
    return (
        alerts.select("orderId", "userId", F.explode("razones").alias("razon"))
        .where(F.col("razon").isNotNull())
    )


def alert_reason_frequency(alerts: DataFrame) -> DataFrame:
    """Occurrences of each reason; count descending, then reason in code-point order."""
    return (
        explode_reasons(alerts)
        .groupBy("razon")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc("razon"))
    )


def daily_alert_reasons(alerts: DataFrame) -> DataFrame:
    """Reason occurrences per detection day (UTC)."""
    return (
        alerts.where(F.col("detectedAt").isNotNull())
        .select(utc_date(F.col("detectedAt")).alias("day"), F.explode("razones").alias("razon"))
        .where(F.col("razon").isNotNull())
        .groupBy("day", "razon")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def distinct_reasons(razones: Column) -> Column:
    """The set of distinct non-null reasons of an alert, sorted by code point."""
    return F.array_sort(F.array_distinct(F.filter(razones, lambda r: r.isNotNull())))


def reason_pairs(razones: Column) -> Column:
    """All unordered pairs (a < b) of the distinct reasons of one alert."""
    reasons = distinct_reasons(razones)
    n = F.size(reasons)
    return F.when(
        n >= 2,
        F.flatten(
            F.transform(
                F.sequence(F.lit(1), n - 1),
                lambda i: F.transform(
                    F.sequence(i + 1, n),
                    lambda j: F.struct(
                        F.element_at(reasons, i).alias("reasonA"),
                        F.element_at(reasons, j).alias("reasonB"),
                    ),
                ),
            )
        ),
    )


def reason_cooccurrence(alerts: DataFrame) -> DataFrame:
    """Alerts that carry each pair of two different reasons."""
    return (
        alerts.select(F.explode(reason_pairs(F.col("razones"))).alias("pair"))
        .groupBy(F.col("pair.reasonA").alias("reasonA"), F.col("pair.reasonB").alias("reasonB"))
        .agg(F.count(F.lit(1)).alias("alerts"))
    )


def rule_reasons(
    total: Column,
    item_count: Column,
    pattern_draw: Column,
    amount_limit: str = AMOUNT_LIMIT,
    items_limit: int = ITEMS_LIMIT,
    pattern_share: float = PATTERN_SHARE,
    labels: tuple[str, str, str] = (AMOUNT_REASON, ITEMS_REASON, PATTERN_REASON),
) -> Column:
    """Reasons the fraud rules give an order, in rule order; never empty, no repeats.

    ``pattern_draw`` is a uniform value in [0, 1): the pattern reason is added when no
    other rule fires, and otherwise when the draw is below ``pattern_share``.
    """
    amount = F.coalesce(total > F.lit(amount_limit).cast("decimal(18,2)"), F.lit(False))
    items = F.coalesce(item_count >= F.lit(items_limit), F.lit(False))
    pattern = ~(amount | items) | (pattern_draw < F.lit(pattern_share))
    return F.array_compact(
        F.array(
            F.when(amount, F.lit(labels[0])),
            F.when(items, F.lit(labels[1])),
            F.when(pattern, F.lit(labels[2])),
        )
    )


def tag_reasons(orders: DataFrame, seed: int = 42) -> DataFrame:
    """Tag every typed order row with the reasons the fraud rules give it.

    The pattern draw is keyed by the order id and amount, so a given seed tags the same
    rows alike on any cluster.
    """
    draw = uniform(seed, F.struct("orderId", "total", "itemCount", "storedAt"), "pattern")
    return orders.select(
        "orderId", "total", "itemCount",
        rule_reasons(F.col("total"), F.col("itemCount"), draw).alias("razones"),
    )


def has_reason(razones: Column, label: str) -> Column:
    """True when the array holds exactly ``label`` (a null element does not make it null)."""
    return F.coalesce(F.array_contains(razones, F.lit(label)), F.lit(False))


def reason_rule_mismatch(alerts: DataFrame) -> DataFrame:
    """Alerts whose reasons disagree with the amount rule, or that carry no reason."""
    has_amount = has_reason(F.col("razones"), AMOUNT_REASON)
    limit = F.lit(AMOUNT_LIMIT).cast("decimal(18,2)")
    no_reason = F.size(F.filter("razones", lambda r: r.isNotNull())) == 0
    issue = (
        F.when(no_reason, F.lit("no_reason"))
        .when((F.col("total") > limit) & ~has_amount, F.lit("amount_missing"))
        .when((F.col("total") <= limit) & has_amount, F.lit("amount_unexpected"))
    )
    return (
        alerts.where(F.col("total").isNotNull() & F.col("razones").isNotNull())
        .select("orderId", "userId", "total", "razones", issue.alias("issue"))
        .where(F.col("issue").isNotNull())
    )


# Reference SQL (DuckDB) for the reason reports.
ALERT_REASON_FREQUENCY_SQL = (
    "SELECT razon, count(*) AS count FROM (SELECT unnest(razones) AS razon FROM alert_events) "
    "WHERE razon IS NOT NULL GROUP BY razon ORDER BY count DESC, razon ASC"
)
EXPLODE_REASONS_SQL = (
    "SELECT orderId, userId, razon FROM (SELECT orderId, userId, unnest(razones) AS razon "
    "FROM alert_events) WHERE razon IS NOT NULL"
)
DAILY_ALERT_REASONS_SQL = (
    f"SELECT ({decode_time_parts_sql('detectedAt')})::DATE AS day, razon, count(*) AS count FROM ("
    f" SELECT detectedAt, unnest(razones) AS razon FROM alert_events "
    f" WHERE {decode_time_parts_sql('detectedAt')} IS NOT NULL) "
    "WHERE razon IS NOT NULL GROUP BY 1, 2"
)
REASON_COOCCURRENCE_SQL = (
    "WITH a AS (SELECT row_number() OVER () AS rid, razones FROM alert_events), "
    "s AS (SELECT DISTINCT rid, r FROM (SELECT rid, unnest(razones) AS r FROM a) WHERE r IS NOT NULL) "
    "SELECT x.r AS reasonA, y.r AS reasonB, count(*) AS alerts FROM s x JOIN s y "
    "ON x.rid = y.rid AND x.r < y.r GROUP BY 1, 2"
)
REASON_RULE_MISMATCH_SQL = (
    "SELECT orderId, userId, total, razones, issue FROM ("
    " SELECT *, CASE WHEN len(list_filter(razones, lambda r: r IS NOT NULL)) = 0 THEN 'no_reason' "
    "  WHEN total > 500.00 AND NOT coalesce(list_contains(razones, 'Monto alto (> $500.00)'), false) "
    "   THEN 'amount_missing' "
    "  WHEN total <= 500.00 AND coalesce(list_contains(razones, 'Monto alto (> $500.00)'), false) "
    "   THEN 'amount_unexpected' END AS issue "
    " FROM alert_events WHERE total IS NOT NULL AND razones IS NOT NULL) WHERE issue IS NOT NULL"
)
