"""Every analysis with a reference SQL statement returns the same rows as DuckDB running
that statement over the same Parquet tables (at scale 0.01 and on the table copy with
nulls, repeats and repeated keys)."""

import pytest

from helpers import assert_same_rows, duck, rows, sql_rows
from orderlens.operators import activity, approx, bursts, metrics, normalize, order_state, quality, rankings, reasons
from orderlens.plans import table_jobs as J

CASES = [
    (J.normalize_orders, normalize.NORMALIZE_ORDERS_SQL),
    (J.normalize_alerts, normalize.NORMALIZE_ALERTS_SQL),
    (J.total_orders, metrics.TOTAL_ORDERS_SQL),
    (J.total_alerts, metrics.TOTAL_ALERTS_SQL),
    (J.orders_with_alerts, metrics.ORDERS_WITH_ALERTS_SQL),
    (J.alert_percentage, metrics.ALERT_PERCENTAGE_SQL),
    (J.average_order_total, metrics.AVERAGE_ORDER_TOTAL_SQL),
    (J.average_item_count, metrics.AVERAGE_ITEM_COUNT_SQL),
    (J.report_summary, metrics.REPORT_SUMMARY_SQL),
    (J.alerts_per_user, metrics.ALERTS_PER_USER_SQL),
    (J.top_users_by_alerts, rankings.TOP_USERS_BY_ALERTS_SQL),
    (J.highest_order_totals, rankings.HIGHEST_ORDER_TOTALS_SQL),
    (J.daily_top_users_by_alerts, rankings.DAILY_TOP_USERS_BY_ALERTS_SQL),
    (J.highest_totals_per_day, rankings.HIGHEST_TOTALS_PER_DAY_SQL),
    (J.top_users_by_spend, rankings.TOP_USERS_BY_SPEND_SQL),
    (J.alert_reason_frequency, reasons.ALERT_REASON_FREQUENCY_SQL),
    (J.explode_reasons, reasons.EXPLODE_REASONS_SQL),
    (J.daily_alert_reasons, reasons.DAILY_ALERT_REASONS_SQL),
    (J.reason_cooccurrence, reasons.REASON_COOCCURRENCE_SQL),
    (J.reason_rule_mismatch, reasons.REASON_RULE_MISMATCH_SQL),
    (J.current_order_state, order_state.CURRENT_ORDER_STATE_SQL),
    (J.amended_orders, order_state.AMENDED_ORDERS_SQL),
    (J.duplicate_order_events, quality.DUPLICATE_ORDER_EVENTS_SQL),
    (J.history_quality_report, quality.HISTORY_QUALITY_REPORT_SQL),
    (J.undecodable_event_times, quality.UNDECODABLE_EVENT_TIMES_SQL),
    (J.event_type_counts, quality.EVENT_TYPE_COUNTS_SQL),
    (J.late_events, quality.LATE_EVENTS_SQL),
    (J.orphan_alerts, quality.ORPHAN_ALERTS_SQL),
    (J.misfiled_alerts, quality.MISFILED_ALERTS_SQL),
    (J.alert_total_mismatch, quality.ALERT_TOTAL_MISMATCH_SQL),
    (J.daily_order_metrics, activity.DAILY_ORDER_METRICS_SQL),
    (J.rolling_7day_alert_rate, activity.ROLLING_7DAY_ALERT_RATE_SQL),
    (J.user_alert_profile, activity.USER_ALERT_PROFILE_SQL),
    (J.alerted_order_details, activity.ALERTED_ORDER_DETAILS_SQL),
    (J.detection_lag_stats, activity.DETECTION_LAG_STATS_SQL),
    (J.alert_detection_sla, activity.ALERT_DETECTION_SLA_SQL),
    (J.missed_rule_orders, activity.MISSED_RULE_ORDERS_SQL),
    (J.order_total_histogram, activity.ORDER_TOTAL_HISTOGRAM_SQL),
    (J.item_count_distribution, activity.ITEM_COUNT_DISTRIBUTION_SQL),
    (J.hourly_order_volume, activity.HOURLY_ORDER_VOLUME_SQL),
    (J.order_total_outliers, activity.ORDER_TOTAL_OUTLIERS_SQL),
    (J.alerts_per_order, activity.ALERTS_PER_ORDER_SQL),
    (J.reason_share_by_amount_band, activity.REASON_SHARE_BY_AMOUNT_BAND_SQL),
    (J.daily_storage_backlog, activity.DAILY_STORAGE_BACKLOG_SQL),
    (J.buyer_alert_bursts, bursts.BUYER_ALERT_BURSTS_SQL),
    (J.buyer_sliding_hour_alerts, bursts.BUYER_SLIDING_HOUR_ALERTS_SQL),
    (J.alert_review_cases, bursts.ALERT_REVIEW_CASES_SQL),
    (J.order_version_history, order_state.ORDER_VERSION_HISTORY_SQL),
    (J.backtest_alert_rules, activity.BACKTEST_ALERT_RULES_SQL),
    (J.learn_reason_thresholds, approx.LEARN_REASON_THRESHOLDS_SQL),
    (J.batch_report, metrics.REPORT_SUMMARY_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def con(base):
    return duck(base)


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_reference_sql(spark, base, con, job, sql):
    assert_same_rows(rows(job(spark, base)), sql_rows(con, sql))


def test_upsert_matches_reference_sql(spark, sf001):
    con = duck(sf001)
    assert_same_rows(rows(J.upsert_current_orders(spark, sf001)), sql_rows(con, order_state.UPSERT_CURRENT_ORDERS_SQL))
