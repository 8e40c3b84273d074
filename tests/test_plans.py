"""Physical plans: top-k without a full sort, pruned scans, no Python in the core jobs."""

from orderlens.operators.activity import order_total_outliers
from orderlens.plans import table_jobs as J


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_take_ordered(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(J.highest_order_totals(spark, sf001))
    assert "TakeOrderedAndProject" in _plan(J.top_users_by_alerts(spark, sf001))


def test_scans_are_pruned(spark, sf001):
    plan = _plan(J.highest_order_totals(spark, sf001))
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "eventType" not in read and "itemCount" not in read and "total" in read
    plan = _plan(J.report_summary(spark, sf001))
    assert "storedAt" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_per_day_top_k_limits_before_shuffle(spark, sf001):
    for job in [J.highest_totals_per_day, J.daily_top_users_by_alerts]:
        plan = _plan(job(spark, sf001))
        # A partial per-day limit runs before the exchange on the day key.
        assert plan.count("WindowGroupLimit") >= 2


def test_summary_has_no_join(spark, sf001):
    plan = _plan(J.report_summary(spark, sf001))
    assert "Join" not in plan and "CartesianProduct" not in plan


def test_no_python_in_core_jobs(spark, sf001):
    for job in [J.report_summary, J.alert_reason_frequency, J.daily_order_metrics, J.current_order_state,
                J.user_alert_profile, J.history_quality_report, J.reason_cooccurrence, J.ingest_order_lines]:
        plan = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_orders_of_a_hot_buyer_are_split(spark, scratch):
    # Made-up orders, most of them by buyer 1.
    rows = spark.range(40_000).selectExpr(
        "'CREATED' AS eventType", "id AS orderId", "IF(id % 10 > 0, 1, id % 997) AS userId", "CAST(id % 90 AS decimal(18,2)) AS total"
    )
    low = {"adaptive.coalescePartitions.enabled": "false", "autoBroadcastJoinThreshold": "-1", "adaptive.autoBroadcastJoinThreshold": "-1", "adaptive.advisoryPartitionSizeInBytes": "8k",
           "adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k", "adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    rows.repartition(8).write.parquet(f"{scratch}/orders")
    try:
        for key, value in low.items():
            spark.conf.set(f"spark.sql.{key}", value)
        found = order_total_outliers(spark.read.parquet(f"{scratch}/orders"))
        found.collect()
        assert "skew=true" in _plan(found)
    finally:
        for key in low:
            spark.conf.unset(f"spark.sql.{key}")
