"""Approximate and sampled answers for very large histories.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``) with a 1% relative
  standard deviation: a few kilobytes of state per group, merged map-side.
* Percentiles use Spark's Greenwald-Khanna summaries (``percentile_approx``) with a
  relative rank error of 1/10,000; each answer is one of the input values.
* Heavy hitters use a Misra-Gries summary per partition (bounded memory), merged by a
  small ``groupBy``.
* Samples are Bernoulli draws per row (``DataFrame.sample``).
"""

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.timestamps import decode_time_parts_sql, utc_date
from orderlens.operators.metrics import summary_inputs
from orderlens.operators.reasons import has_reason
from orderlens.schemas import AMOUNT_REASON
from orderlens.sources.workspace import materialize

DISTINCT_RSD = 0.01
PERCENTILE_ACCURACY = 10_000
PERCENTILES = (0.5, 0.9, 0.99)


def approx_distinct_users_per_day(orders: DataFrame) -> DataFrame:
    """Estimated distinct buyers per UTC creation day."""
    return (
        orders.where(F.col("createdAt").isNotNull())
        .groupBy(utc_date(F.col("createdAt")).alias("day"))
        .agg(F.approx_count_distinct("userId", DISTINCT_RSD).alias("approxUsers"))
    )


def approx_alerted_orders(alerts: DataFrame) -> DataFrame:
    """Estimated distinct alerted order ids, a null id counting as one value."""
    has_null = F.coalesce(F.max(F.col("orderId").isNull().cast("long")), F.lit(0))
    return alerts.agg(
        (F.approx_count_distinct("orderId", DISTINCT_RSD) + has_null).alias("approxOrdersWithAlerts")
    )


def approx_order_total_percentiles(orders: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the non-null amounts."""
    q = F.percentile_approx("total", list(PERCENTILES), PERCENTILE_ACCURACY)
    return orders.agg(q.alias("q")).select(
        *[F.col("q")[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])]
    )


def storage_lag_percentiles(orders: DataFrame, alerts: DataFrame) -> DataFrame:
    """Approximate percentiles of the storage delay in seconds, per history."""
    def delays(df: DataFrame, source: str, event_time: str) -> DataFrame:
        delay = (F.unix_micros("storedAt") - F.unix_micros(event_time)) / F.lit(1_000_000.0)
        return df.select(F.lit(source).alias("source"), delay.alias("delay")).where(F.col("delay").isNotNull())

    both = delays(orders, "order_events", "createdAt").unionByName(delays(alerts, "alert_events", "detectedAt"))
    q = F.percentile_approx("delay", list(PERCENTILES), PERCENTILE_ACCURACY)
    return both.groupBy("source").agg(q.alias("q")).select(
        "source", *[F.col("q")[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])]
    )


def bernoulli_sample(df: DataFrame, fraction: float = 0.01, seed: int | None = 42) -> DataFrame:
    """Each row kept independently with probability ``fraction``."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def sampled_report_summary(orders: DataFrame, alerts: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Report summary estimated from a Bernoulli sample of each history."""
    sample = summary_inputs(bernoulli_sample(orders, fraction, seed), bernoulli_sample(alerts, fraction, seed + 1))
    scale = 1.0 / fraction
    is_order = F.col("isOrder")
    return sample.agg(
        F.round(F.count(F.when(is_order, 1)) * scale).cast("bigint").alias("estOrders"),
        F.round(F.count(F.when(~is_order, 1)) * scale).cast("bigint").alias("estAlerts"),
        F.avg(F.col("total").cast("double")).alias("estAverageOrderTotal"),
        F.avg(F.col("itemCount").cast("double")).alias("estAverageItemCount"),
    )


_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("userId", T.LongType()),
        T.StructField("isTotal", T.BooleanType()),
        T.StructField("count", T.LongType()),
    ]
)


def _misra_gries(capacity: int):
    """Per-partition Misra-Gries summary of ``userId`` with at most ``capacity`` counters.

    Every kept count underestimates the true count by at most rows / (capacity + 1).
    The partition's row count is emitted as an extra record flagged ``isTotal``.  Built
    by a factory so that the function is shipped to executors by value.
    """
    def summarize(batches):
        counters = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            rows += len(batch)
            seen = batch["userId"].dropna().astype("int64").value_counts()
            counters = counters.add(seen, fill_value=0).astype("int64")
            if len(counters) > capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters - cut
                counters = counters[counters > 0]
        users = list(counters.index.astype("int64")) + [None]
        yield pd.DataFrame(
            {
                "userId": pd.array(users, dtype="Int64"),
                "isTotal": [False] * len(counters) + [True],
                "count": list(counters.values.astype("int64")) + [rows],
            }
        )

    return summarize


def heavy_hitter_alert_users(alerts: DataFrame, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Buyers with at least ``support`` of all alert rows, in one bounded-memory pass.

    Counts are Misra-Gries estimates that undercount by at most ``error / 2`` of the
    rows.  A buyer is listed when its estimate reaches ``support - error / 2`` of the
    rows, so every buyer at or above ``support`` is listed and no buyer below half of
    it is.
    """
    capacity = int(math.ceil(2.0 / error))
    summaries = alerts.select("userId").mapInPandas(_misra_gries(capacity), _SUMMARY_SCHEMA)
    # The merged summary holds at most ``capacity`` rows per input partition; it is
    # materialised so that the alerts are read exactly once.
    merged = materialize(summaries.groupBy("isTotal", "userId").agg(F.sum("count").alias("count")))
    total = merged.where(F.col("isTotal")).agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n")).scalar()
    threshold = total * F.lit(support) - total / F.lit(capacity + 1)
    return (
        merged.where(~F.col("isTotal") & (F.col("count") >= threshold) & (F.col("count") > 0))
        .select("userId", F.col("count").cast("bigint").alias("estimatedAlerts"))
    )


def _bucket_bounds(values: DataFrame, column: str, buckets: int) -> DataFrame:
    fractions = [i / buckets for i in range(1, buckets)]
    return values.agg(F.percentile_approx(column, fractions, PERCENTILE_ACCURACY).alias("bounds"))


def learn_reason_thresholds(alerts: DataFrame, label: str = AMOUNT_REASON, buckets: int = 256) -> DataFrame:
    """The amount threshold t that best reproduces the stored high-amount reason.

    For each distinct amount t, errors(t) counts alerts whose ``total > t`` disagrees
    with carrying ``label``.  It is a prefix sum over amounts in order:
    errors(t) = positives at or below t + negatives above t.  The prefix sums are
    computed in parallel: distinct amounts are cut into ``buckets`` ranges by
    approximate quantiles, each range is summed, the range offsets are accumulated over
    the few range totals, and a window inside each range adds the rest.
    """
    rows = alerts.where(F.col("total").isNotNull() & F.col("razones").isNotNull()).select(
        "total", has_reason(F.col("razones"), label).alias("label")
    )
    # One row per distinct amount, used three times below: materialised so that the
    # alerts are read once.
    per_value = materialize(
        rows.groupBy("total").agg(
            F.count(F.when(F.col("label"), 1)).alias("pos"),
            F.count(F.when(~F.col("label"), 1)).alias("neg"),
        )
    )
    bounds = _bucket_bounds(per_value, "total", buckets).scalar()
    # The bounds are attached first: a subquery may not sit inside a lambda.
    bucketed = per_value.withColumn("bounds", bounds).select(
        "total", "pos", "neg", F.size(F.filter("bounds", lambda b: b < F.col("total"))).alias("bucket")
    )
    per_bucket = bucketed.groupBy("bucket").agg(F.sum("pos").alias("bpos"), F.sum("neg").alias("bneg"))
    everything = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        "bucket",
        F.coalesce(F.sum("bpos").over(before), F.lit(0)).alias("posBefore"),
        F.coalesce(F.sum("bneg").over(before), F.lit(0)).alias("negBefore"),
        F.sum("bneg").over(everything).alias("negAll"),
        (F.sum("bpos").over(everything) + F.sum("bneg").over(everything)).alias("rows"),
    )
    within = Window.partitionBy("bucket").orderBy("total").rowsBetween(Window.unboundedPreceding, 0)
    # ``offsets`` has one row per bucket, so at most ``buckets`` rows: safe to broadcast.
    scored = bucketed.join(F.broadcast(offsets), "bucket").select(
        F.col("total").alias("threshold"),
        (
            F.col("posBefore") + F.sum("pos").over(within)
            + F.col("negAll") - F.col("negBefore") - F.sum("neg").over(within)
        ).alias("errors"),
        "rows",
    )
    return scored.orderBy("errors", "threshold").limit(1).select(
        "threshold", F.col("errors").cast("bigint"), F.col("rows").cast("bigint")
    )


# Reference SQL (DuckDB): the exact answers the estimates are checked against.
_CREATED_AT = decode_time_parts_sql("createdAt")
EXACT_DISTINCT_USERS_PER_DAY_SQL = (
    f"SELECT ts::DATE AS day, count(DISTINCT userId) AS approxUsers FROM "
    f"(SELECT {_CREATED_AT} AS ts, userId FROM order_events) WHERE ts IS NOT NULL GROUP BY 1"
)
LEARN_REASON_THRESHOLDS_SQL = (
    "WITH r AS (SELECT total, coalesce(list_contains(razones, 'Monto alto (> $500.00)'), false) AS label "
    " FROM alert_events WHERE total IS NOT NULL AND razones IS NOT NULL), "
    "v AS (SELECT total, count(*) FILTER (WHERE label) AS pos, count(*) FILTER (WHERE NOT label) AS neg "
    " FROM r GROUP BY total), "
    "s AS (SELECT total, sum(pos) OVER (ORDER BY total) AS cpos, sum(neg) OVER (ORDER BY total) AS cneg, "
    " sum(neg) OVER () AS nall, sum(pos + neg) OVER () AS n FROM v) "
    "SELECT total AS threshold, (cpos + nall - cneg)::BIGINT AS errors, n::BIGINT AS rows FROM s "
    "ORDER BY errors, threshold LIMIT 1"
)
