"""Results are UTC calendar facts: they do not change with the session time zone."""

import pytest

from helpers import assert_same_rows, rows
from orderlens.plans import table_jobs as J

JOBS = [J.daily_order_metrics, J.hourly_order_volume, J.late_events, J.misfiled_alerts, J.daily_alert_reasons,
        J.highest_totals_per_day, J.daily_storage_backlog, J.export_order_history]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_independent_of_session_zone(spark, data_dir, job):
    base = f"{data_dir}/sf0.001"
    utc = rows(job(spark, base))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        shifted = rows(job(spark, base))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(shifted, utc)
