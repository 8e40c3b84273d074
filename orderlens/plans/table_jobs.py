"""Jobs over a base folder of Parquet history tables.

Each function takes a ``SparkSession`` and the base folder that holds ``order_events``,
``alert_events``, ``history_lines`` and ``generator_settings``, and returns the lazy
result ``DataFrame`` of one analysis.  Jobs that write folders (reports, exported or
compacted histories, synthetic histories) write below the session's shared
``spark.checkpoint.dir`` and return what they wrote.
"""

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import activity, approx, bursts, metrics, normalize, order_state, point_in_time, quality, rankings, reasons, seasonal
from orderlens.sources import tables


def _orders(spark: SparkSession, base: str) -> DataFrame:
    return normalize.normalize_orders(tables.order_events(spark, base))


def _alerts(spark: SparkSession, base: str) -> DataFrame:
    return normalize.normalize_alerts(tables.alert_events(spark, base))


def normalize_orders(spark: SparkSession, base: str) -> DataFrame:
    """Typed orders: the seven fields with createdAt decoded, one row per stored row."""
    return _orders(spark, base)


def normalize_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Typed alerts: the seven fields with detectedAt decoded, one row per stored row."""
    return _alerts(spark, base)


def total_orders(spark: SparkSession, base: str) -> DataFrame:
    """Number of stored order rows, whatever their type or repetition."""
    return metrics.total_orders(tables.order_events(spark, base))


def total_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Number of stored alert rows."""
    return metrics.total_alerts(tables.alert_events(spark, base))


def orders_with_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct order ids named by alerts, a null id counting once."""
    return metrics.orders_with_alerts(tables.alert_events(spark, base))


def alert_percentage(spark: SparkSession, base: str) -> DataFrame:
    """Alerted orders as a percentage of stored order rows, as the report states it."""
    return metrics.alert_percentage(tables.order_events(spark, base), tables.alert_events(spark, base))


def average_order_total(spark: SparkSession, base: str) -> DataFrame:
    """Average order amount, as the report states it."""
    return metrics.average_order_total(tables.order_events(spark, base))


def average_item_count(spark: SparkSession, base: str) -> DataFrame:
    """Average basket size, as the report states it."""
    return metrics.average_item_count(tables.order_events(spark, base))


def report_summary(spark: SparkSession, base: str) -> DataFrame:
    """The report's one-row summary."""
    return metrics.report_summary(tables.order_events(spark, base), tables.alert_events(spark, base))


def alerts_per_user(spark: SparkSession, base: str) -> DataFrame:
    """Alert rows per buyer."""
    return metrics.alerts_per_user(tables.alert_events(spark, base))


def top_users_by_alerts(spark: SparkSession, base: str) -> DataFrame:
    """The ten buyers with the most alerts, in report order."""
    return rankings.top_users_by_alerts(tables.alert_events(spark, base))


def highest_order_totals(spark: SparkSession, base: str) -> DataFrame:
    """The ten largest order rows by amount, in report order."""
    return rankings.highest_order_totals(_orders(spark, base))


def daily_top_users_by_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Per detection day, the ten buyers with the most alerts that day."""
    return rankings.daily_top_users_by_alerts(_alerts(spark, base))


def highest_totals_per_day(spark: SparkSession, base: str) -> DataFrame:
    """Per creation day, the ten largest order rows by amount."""
    return rankings.highest_totals_per_day(_orders(spark, base))


def top_users_by_spend(spark: SparkSession, base: str) -> DataFrame:
    """The ten buyers with the largest spend over their distinct created orders."""
    return rankings.top_users_by_spend(tables.order_events(spark, base))


def alert_reason_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of each alert reason, in report order."""
    return reasons.alert_reason_frequency(tables.alert_events(spark, base))


def explode_reasons(spark: SparkSession, base: str) -> DataFrame:
    """One row per reason of each alert."""
    return reasons.explode_reasons(tables.alert_events(spark, base))


def daily_alert_reasons(spark: SparkSession, base: str) -> DataFrame:
    """Reason occurrences per detection day."""
    return reasons.daily_alert_reasons(_alerts(spark, base))


def reason_cooccurrence(spark: SparkSession, base: str) -> DataFrame:
    """Alerts carrying each pair of two different reasons."""
    return reasons.reason_cooccurrence(tables.alert_events(spark, base))


def reason_rule_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Alerts whose reasons disagree with the amount rule or carry none."""
    return reasons.reason_rule_mismatch(tables.alert_events(spark, base))


def tag_reasons(spark: SparkSession, base: str) -> DataFrame:
    """Every order row tagged with the reasons the fraud rules give it."""
    return reasons.tag_reasons(_orders(spark, base))


def _orders_with_folder(spark: SparkSession, base: str) -> DataFrame:
    return normalize.normalize_orders(tables.order_events(spark, base), keep_folder=True)


def _alerts_with_folder(spark: SparkSession, base: str) -> DataFrame:
    return normalize.normalize_alerts(tables.alert_events(spark, base), keep_folder=True)


def current_order_state(spark: SparkSession, base: str) -> DataFrame:
    """The latest stored row of each order and its number of rows."""
    return order_state.current_order_state(_orders(spark, base))


def amended_orders(spark: SparkSession, base: str) -> DataFrame:
    """Orders updated after creation, with first and latest amount and basket size."""
    return order_state.amended_orders(tables.order_events(spark, base))


def duplicate_order_events(spark: SparkSession, base: str) -> DataFrame:
    """Stored order rows present more than once, with their copies."""
    return quality.duplicate_order_events(tables.order_events(spark, base))


def history_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Per history and day folder: rows, all-null rows, null ids, bad times, repeats."""
    return quality.history_quality_report(tables.order_events(spark, base), tables.alert_events(spark, base))


def undecodable_event_times(spark: SparkSession, base: str) -> DataFrame:
    """Rows whose time array is present but names no real time."""
    return quality.undecodable_event_times(tables.order_events(spark, base), tables.alert_events(spark, base))


def event_type_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per verbatim event type in each history."""
    return quality.event_type_counts(tables.order_events(spark, base), tables.alert_events(spark, base))


def late_events(spark: SparkSession, base: str) -> DataFrame:
    """Order rows stored over a day after creation or filed under another day."""
    return quality.late_events(_orders_with_folder(spark, base))


def orphan_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Alerted order ids unknown to the order history, with their alert rows."""
    return quality.orphan_alerts(tables.order_events(spark, base), tables.alert_events(spark, base))


def misfiled_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Alerts filed under a day other than their order's creation day."""
    return quality.misfiled_alerts(_orders(spark, base), _alerts_with_folder(spark, base))


def alert_total_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Alerts whose amount differs from their order's creating event."""
    return quality.alert_total_mismatch(_orders(spark, base), tables.alert_events(spark, base))


def daily_order_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Per creation day: events, distinct and alerted orders, alert share, mean amount."""
    return activity.daily_order_metrics(_orders(spark, base), tables.alert_events(spark, base))


def rolling_7day_alert_rate(spark: SparkSession, base: str) -> DataFrame:
    """Trailing seven-day alert share per creation day."""
    return activity.rolling_7day_alert_rate(daily_order_metrics(spark, base))


def user_alert_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per buyer: orders, largest amount, alerts, alerted orders and alerted share."""
    return activity.user_alert_profile(tables.order_events(spark, base), tables.alert_events(spark, base))


def alerted_order_details(spark: SparkSession, base: str) -> DataFrame:
    """Each alert with its order's creating event and the detection delay."""
    details = activity.alerted_order_details(_orders(spark, base), _alerts(spark, base))
    return details.select(*activity.ALERTED_ORDER_DETAIL_COLUMNS)


def detection_lag_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per reason, the minimum, mean and maximum detection delay."""
    return activity.detection_lag_stats(activity.alerted_order_details(_orders(spark, base), _alerts(spark, base)))


def alert_detection_sla(spark: SparkSession, base: str) -> DataFrame:
    """Per creation day, the share of alerted orders first detected within ten minutes."""
    return activity.alert_detection_sla(_orders(spark, base), _alerts(spark, base))


def missed_rule_orders(spark: SparkSession, base: str) -> DataFrame:
    """Created orders that meet an alert rule but have no alert."""
    return activity.missed_rule_orders(tables.order_events(spark, base), tables.alert_events(spark, base))


def order_total_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Order rows and amount per band of 100."""
    return activity.order_total_histogram(tables.order_events(spark, base))


def item_count_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Order rows per basket size."""
    return activity.item_count_distribution(tables.order_events(spark, base))


def hourly_order_volume(spark: SparkSession, base: str) -> DataFrame:
    """Order rows and amount per UTC hour of creation."""
    return activity.hourly_order_volume(_orders(spark, base))


def order_total_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Created orders far above their buyer's usual amount."""
    return activity.order_total_outliers(tables.order_events(spark, base))


def alerts_per_order(spark: SparkSession, base: str) -> DataFrame:
    """Alert rows, first detection and distinct detections per order."""
    return activity.alerts_per_order(_alerts(spark, base))


def approx_distinct_users_per_day(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct buyers per creation day."""
    return approx.approx_distinct_users_per_day(_orders(spark, base))


def approx_order_total_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the amounts."""
    return approx.approx_order_total_percentiles(tables.order_events(spark, base))


def approx_alerted_orders(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct alerted orders."""
    return approx.approx_alerted_orders(tables.alert_events(spark, base))


def heavy_hitter_alert_users(spark: SparkSession, base: str) -> DataFrame:
    """Buyers with at least 1% of all alerts, in one bounded-memory pass."""
    return approx.heavy_hitter_alert_users(tables.alert_events(spark, base))


def storage_lag_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate storage-delay percentiles per history."""
    return approx.storage_lag_percentiles(_orders(spark, base), _alerts(spark, base))


def sampled_report_summary(spark: SparkSession, base: str) -> DataFrame:
    """The report summary estimated from a 1% sample of each history."""
    return approx.sampled_report_summary(tables.order_events(spark, base), tables.alert_events(spark, base))


def bernoulli_sample_orders(spark: SparkSession, base: str) -> DataFrame:
    """A 1% Bernoulli sample of the typed order rows."""
    return approx.bernoulli_sample(_orders(spark, base), fraction=0.01)


def learn_reason_thresholds(spark: SparkSession, base: str) -> DataFrame:
    """The amount threshold that best reproduces the stored high-amount reason."""
    return approx.learn_reason_thresholds(tables.alert_events(spark, base))


def batch_report(spark: SparkSession, base: str) -> DataFrame:
    """Run the report job over the stored tables; the five report folders go to a fresh
    run folder under the shared checkpoint folder.  Returns the summary row."""
    from orderlens.plans.report import run_report
    from orderlens.sources.workspace import new_run_folder

    return run_report(
        spark,
        tables.order_events(spark, base),
        tables.alert_events(spark, base),
        new_run_folder(spark, "batch-report"),
        top_n=10,
        show=True,
    )


def generate_orders(spark: SparkSession, base: str) -> DataFrame:
    """The synthetic orders of every generation request."""
    from orderlens.operators import synthetic

    return synthetic.generate_orders(tables.generator_settings(spark, base)).select(
        "setting_id", "orderId", "userId", "total", "itemCount", "createdAt", "storedAt"
    )


def derive_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Synthetic alerts (rate 0.05, seed 42) over the creating events of stored orders."""
    from pyspark.sql import functions as F

    from orderlens.operators import synthetic

    typed = _orders(spark, base).where(F.col("createdAt").isNotNull())
    return synthetic.derive_alerts(order_state.creating_events(typed), 0.05, 42)


def synthetic_history(spark: SparkSession, base: str) -> DataFrame:
    """Write a synthetic history per generation request; counts written."""
    from orderlens.plans import history_jobs
    from orderlens.sources.workspace import new_run_folder

    settings = tables.generator_settings(spark, base)
    return history_jobs.synthetic_history(spark, settings, new_run_folder(spark, "synthetic-history"))


def generate_and_report(spark: SparkSession, base: str) -> DataFrame:
    """Generate, read back and report per generation request; summary rows."""
    from orderlens.plans import history_jobs
    from orderlens.sources.workspace import new_run_folder

    settings = tables.generator_settings(spark, base)
    return history_jobs.generate_and_report(spark, settings, new_run_folder(spark, "generate-and-report"))


def export_order_history(spark: SparkSession, base: str) -> DataFrame:
    """Write typed orders back as JSON Lines by creation day; the lines written."""
    from orderlens.plans import history_jobs
    from orderlens.sources.workspace import new_run_folder

    return history_jobs.export_order_history(_orders(spark, base), new_run_folder(spark, "export-orders"))


def export_alert_history(spark: SparkSession, base: str) -> DataFrame:
    """Write typed alerts back as JSON Lines in their day folders; the lines written."""
    from orderlens.plans import history_jobs
    from orderlens.sources.workspace import new_run_folder

    return history_jobs.export_alert_history(_alerts_with_folder(spark, base), new_run_folder(spark, "export-alerts"))


def ingest_order_lines(spark: SparkSession, base: str) -> DataFrame:
    """Typed orders with their day folder, parsed from raw order lines."""
    from orderlens.plans import landing

    return landing.ingest_order_lines(tables.history_lines(spark, base))


def ingest_alert_lines(spark: SparkSession, base: str) -> DataFrame:
    """Typed alerts with their day folder, parsed from raw alert lines."""
    from orderlens.plans import landing

    return landing.ingest_alert_lines(tables.history_lines(spark, base))


def quarantine_bad_lines(spark: SparkSession, base: str) -> DataFrame:
    """Raw lines that yield no usable event, with the first failing check."""
    from orderlens.plans import landing
    from orderlens.sources.workspace import new_run_folder

    run = new_run_folder(spark, "quarantine")
    return landing.quarantine_bad_lines(tables.history_lines(spark, base), f"{run}/quarantine", f"{run}/accepted")


def compact_history(spark: SparkSession, base: str) -> DataFrame:
    """Rewrite raw lines into bounded bulk files; where each line landed."""
    from orderlens.plans import landing
    from orderlens.sources.workspace import new_run_folder

    return landing.compact_history(tables.history_lines(spark, base), new_run_folder(spark, "compact-history"))


def upsert_current_orders(spark: SparkSession, base: str) -> DataFrame:
    """Merge the day folders of the stored orders into a fresh current-orders table,
    a week of folders per commit."""
    from orderlens.plans import upsert
    from orderlens.sources.workspace import new_run_folder

    table = new_run_folder(spark, "current-orders")
    return upsert.upsert_day_folders(spark, table, _orders_with_folder(spark, base), folders_per_commit=7)


def alert_risk_model(spark: SparkSession, base: str) -> DataFrame:
    """Alert-risk scores of every created order from a model trained on four fifths of them."""
    from orderlens.operators import models

    return models.alert_risk_model(_orders(spark, base), _alerts(spark, base))


def order_kmeans_segments(spark: SparkSession, base: str) -> DataFrame:
    """K-means spending segment of each created order."""
    from orderlens.operators import models

    return models.order_kmeans_segments(_orders(spark, base))


def reason_share_by_amount_band(spark: SparkSession, base: str) -> DataFrame:
    """Per amount band, alerts carrying each reason and their share."""
    return activity.reason_share_by_amount_band(tables.alert_events(spark, base))


def daily_storage_backlog(spark: SparkSession, base: str) -> DataFrame:
    """Per history and storage day, events filed under earlier day folders."""
    return activity.daily_storage_backlog(tables.order_events(spark, base), tables.alert_events(spark, base))


def buyer_alert_bursts(spark: SparkSession, base: str) -> DataFrame:
    """Per buyer, the busiest alert hour and the shortest gap between alerts."""
    return bursts.buyer_alert_bursts(_alerts(spark, base))


def buyer_sliding_hour_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Per buyer, the most alerts in any span of one hour."""
    return bursts.buyer_sliding_hour_alerts(_alerts(spark, base))


def alert_review_cases(spark: SparkSession, base: str) -> DataFrame:
    """The alerts of each buyer, grouped into cases for investigators."""
    return bursts.alert_review_cases(_alerts(spark, base))


def order_version_history(spark: SparkSession, base: str) -> DataFrame:
    """Every state of each order with the period it was valid."""
    return order_state.order_version_history(_orders(spark, base))


def backtest_alert_rules(spark: SparkSession, base: str) -> DataFrame:
    """Orders that other amount and basket-size thresholds would flag."""
    return activity.backtest_alert_rules(tables.order_events(spark, base), tables.alert_events(spark, base))


def backfill_daily_reports(spark: SparkSession, base: str) -> DataFrame:
    """The report summary as it stood after each day folder, also written as a CSV report."""
    from orderlens.operators.backfill import daily_report_summaries
    from orderlens.sources.sinks import write_csv_report
    from orderlens.sources.workspace import new_run_folder

    summaries = daily_report_summaries(tables.order_events(spark, base), tables.alert_events(spark, base))
    write_csv_report(summaries, new_run_folder(spark, "daily-reports"))
    return summaries


def consolidate_history(spark: SparkSession, base: str) -> DataFrame:
    """Each event of the raw lines once, from both file layouts, with the copies found in each."""
    from orderlens.plans import upkeep
    from orderlens.sources.workspace import new_run_folder

    return upkeep.consolidate_history(tables.history_lines(spark, base), new_run_folder(spark, "consolidated-history"))


def repair_day_folders(spark: SparkSession, base: str) -> DataFrame:
    """Both histories refiled under the days their rows belong to."""
    from orderlens.plans import upkeep
    from orderlens.sources.workspace import new_run_folder

    return upkeep.repair_day_folders(tables.order_events(spark, base), tables.alert_events(spark, base), new_run_folder(spark, "repaired-history"))


def erase_buyers(spark: SparkSession, base: str, buyers: tuple[int, ...] = (777, 1000, 1001)) -> DataFrame:
    """Both histories without the buyers who asked to be erased and all their orders and alerts."""
    from orderlens.plans import upkeep
    from orderlens.sources.workspace import new_run_folder

    return upkeep.erase_buyers(tables.order_events(spark, base), tables.alert_events(spark, base), buyers, new_run_folder(spark, "erased-buyers"))


def alert_order_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Each alert with its order as it stood at detection."""
    return point_in_time.alert_order_as_of(_orders(spark, base), _alerts(spark, base))


def buyer_history_at_order(spark: SparkSession, base: str) -> DataFrame:
    """Each order with what was known of its buyer when it was placed."""
    return point_in_time.buyer_history_at_order(_orders(spark, base), _alerts(spark, base))


def hourly_volume_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Hours with far more or fewer order events than usual for that weekday and hour."""
    return seasonal.hourly_volume_anomalies(_orders(spark, base))


def report_for_any_period(spark: SparkSession, base: str) -> DataFrame:
    """The report summary of the last 7, 30 and 90 days up to each day, from stored day summaries."""
    from orderlens.plans import period_reports
    from orderlens.sources.workspace import new_run_folder

    path = new_run_folder(spark, "day-summaries")
    period_reports.write_day_summaries(tables.order_events(spark, base), tables.alert_events(spark, base), path)
    return period_reports.report_for_periods(spark, path, spans=(7, 30, 90))


def line_schema_drift(spark: SparkSession, base: str) -> DataFrame:
    """Fields and JSON types of the raw lines, with the days they occur."""
    from orderlens.operators import drift

    return drift.line_schema_drift(tables.history_lines(spark, base))


def nightly_history_load(spark: SparkSession, base: str) -> DataFrame:
    """Load the raw lines into fresh typed tables, one day folder after another; the account of each folder."""
    from orderlens.plans import nightly
    from orderlens.sources.workspace import new_run_folder

    return nightly.load_day_folders(tables.history_lines(spark, base), new_run_folder(spark, "loaded-history"))
