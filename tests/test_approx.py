"""Approximate answers against exact ones, and the threshold learner against brute force."""

import math
from decimal import Decimal

from pyspark.sql import functions as F

from orderlens.operators import approx
from orderlens.operators.normalize import normalize_alerts, normalize_orders
from orderlens.sources import tables


def test_distinct_estimates(spark, sf001):
    orders = normalize_orders(tables.order_events(spark, sf001))
    est = {r.day: r.approxUsers for r in approx.approx_distinct_users_per_day(orders).collect()}
    from orderlens.functions.timestamps import utc_date

    exact = {
        r.day: r.n
        for r in orders.where(F.col("createdAt").isNotNull())
        .groupBy(utc_date(F.col("createdAt")).alias("day"))
        .agg(F.countDistinct("userId").alias("n"))
        .collect()
    }
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.1 * exact[d] for d in exact)
    alerts = tables.alert_events(spark, sf001)
    exact_ids = alerts.agg(F.count_distinct(F.struct("orderId"))).first()[0]
    assert abs(approx.approx_alerted_orders(alerts).first()[0] - exact_ids) <= 0.05 * exact_ids
    assert approx.approx_alerted_orders(alerts.limit(0)).first()[0] == 0


def _rank_ok(values, v, q):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def test_percentiles(spark, sf001):
    orders = tables.order_events(spark, sf001)
    totals = [r.total for r in orders.where(F.col("total").isNotNull()).select("total").collect()]
    row = approx.approx_order_total_percentiles(orders).first()
    for q, v in zip(approx.PERCENTILES, row):
        assert v in set(totals) and _rank_ok(totals, v, q)
    typed_o = normalize_orders(orders)
    typed_a = normalize_alerts(tables.alert_events(spark, sf001))
    lags = approx.storage_lag_percentiles(typed_o, typed_a).collect()
    assert {r.source for r in lags} == {"order_events", "alert_events"}
    delays = [
        r.d for r in typed_o.select(((F.unix_micros("storedAt") - F.unix_micros("createdAt")) / 1e6).alias("d"))
        .where("d IS NOT NULL").collect()
    ]
    orow = next(r for r in lags if r.source == "order_events")
    for q, v in zip(approx.PERCENTILES, [orow.p50, orow.p90, orow.p99]):
        assert _rank_ok(delays, v, q)


def test_heavy_hitters_against_exact(spark, sf001):
    alerts = tables.alert_events(spark, sf001)
    n = alerts.count()
    exact = {r.userId: r.c for r in alerts.where("userId IS NOT NULL").groupBy("userId").agg(F.count("*").alias("c")).collect()}
    listed = {r.userId: r.estimatedAlerts for r in approx.heavy_hitter_alert_users(alerts.repartition(7)).collect()}
    assert all(u in listed for u, c in exact.items() if c >= 0.01 * n)
    assert all(exact[u] >= 0.005 * n for u in listed)
    assert all(abs(listed[u] - exact[u]) <= 0.001 * n for u in listed)


def test_heavy_hitters_small_capacity(spark):
    # Made-up alert rows: one buyer holds a third of them, the rest are spread thin.
    rows = [(1,)] * 3000 + [(i,) for i in range(2, 6002)]
    df = spark.createDataFrame(rows, "userId bigint").repartition(4)
    listed = {r.userId: r.estimatedAlerts for r in approx.heavy_hitter_alert_users(df, support=0.1, error=0.02).collect()}
    assert set(listed) == {1}
    assert abs(listed[1] - 3000) <= 0.02 * 9000


def test_samples(spark, sf001):
    orders = normalize_orders(tables.order_events(spark, sf001))
    n = orders.count()
    kept = approx.bernoulli_sample(orders, 0.01, seed=3)
    k = kept.count()
    assert abs(k - 0.01 * n) <= 5 * math.sqrt(n * 0.01 * 0.99)
    assert kept.exceptAll(orders).count() == 0
    est = approx.sampled_report_summary(tables.order_events(spark, sf001), tables.alert_events(spark, sf001)).first()
    assert abs(est.estOrders - n) <= 5 * 100 * math.sqrt(n * 0.01 * 0.99)


def test_learned_threshold_brute_force(spark):
    # Made-up alerts: the amount label is given above 500 with two mistakes.
    label = "Monto alto (> $500.00)"
    rows = [(Decimal(t), [label] if t > 500 else ["x"]) for t in range(480, 521)]
    rows += [(Decimal(490), [label]), (Decimal(515), ["x"]), (None, [label]), (Decimal(700), None)]
    df = spark.createDataFrame(rows, "total decimal(18,2), razones array<string>")
    got = approx.learn_reason_thresholds(df, buckets=4).first()
    usable = [(t, r) for t, r in rows if t is not None and r is not None]
    best = min(
        (sum((tt > t) != (label in rr) for tt, rr in usable), t) for t in sorted({t for t, _ in usable})
    )
    assert (got.errors, got.threshold, got.rows) == (best[0], best[1], len(usable))
    assert approx.learn_reason_thresholds(df.limit(0)).count() == 0
