"""Random operators over the stored tables keep their laws within five standard errors."""

import math

from pyspark.sql import functions as F

from orderlens.operators import approx
from orderlens.plans import table_jobs as J
from orderlens.schemas import AMOUNT_REASON, ITEMS_REASON, PATTERN_REASON


def _within(k, n, p):
    return abs(k - n * p) <= 5 * math.sqrt(n * p * (1 - p)) + 1


def test_tag_reasons(spark, sf001):
    tagged = J.tag_reasons(spark, sf001)
    assert tagged.count() == J.normalize_orders(spark, sf001).count()
    assert tagged.where(F.size("razones") == 0).count() == 0
    assert tagged.where(F.size(F.array_distinct("razones")) != F.size("razones")).count() == 0
    fired = tagged.where(F.array_contains("razones", AMOUNT_REASON) | F.array_contains("razones", ITEMS_REASON))
    n, k = fired.count(), fired.where(F.array_contains("razones", PATTERN_REASON)).count()
    assert n > 0 and _within(k, n, 0.35)
    amount_rule = tagged.where((F.col("total") > 500) != F.coalesce(F.array_contains("razones", AMOUNT_REASON), F.lit(False)))
    assert amount_rule.where(F.col("total").isNotNull()).count() == 0


def test_derive_alerts(spark, sf001):
    alerts = J.derive_alerts(spark, sf001)
    orders = (
        J.normalize_orders(spark, sf001)
        .where((F.col("eventType") == "CREATED") & F.col("orderId").isNotNull() & F.col("createdAt").isNotNull())
        .select("orderId").distinct()
    )
    n, k = orders.count(), alerts.count()
    assert _within(k, n, 0.05)
    assert alerts.groupBy("orderId").count().where("count > 1").count() == 0
    assert alerts.join(orders, "orderId", "left_anti").count() == 0


def test_bernoulli_per_group(spark, sf001):
    orders = J.normalize_orders(spark, sf001)
    kept = approx.bernoulli_sample(orders, 0.01, seed=21)
    for group in [F.col("userId") == 777, F.col("eventType") == "CREATED", F.month("createdAt") == 3]:
        n = orders.where(group).count()
        assert _within(kept.where(group).count(), n, 0.01)
