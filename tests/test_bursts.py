"""Bursts of alerts, against a brute-force computation."""

import datetime as dt
import random

from orderlens.operators.bursts import buyer_alert_bursts, buyer_sliding_hour_alerts


def test_bursts_brute_force(spark):
    # Made-up alerts: buyer 1 holds a third of them; buyer 5 has one alert, buyer 6 two at the
    # same time, buyer 7 two exactly one hour apart and buyer 8 a burst across an hour boundary.
    rnd = random.Random(4)
    start = dt.datetime(2026, 3, 1)
    rows = [(1, start + dt.timedelta(seconds=rnd.randint(0, 10**6))) for _ in range(600)]
    rows += [(u, start + dt.timedelta(seconds=rnd.randint(0, 10**6))) for u in (2, 3, 4) for _ in range(400)]
    rows += [(5, start), (6, start), (6, start), (7, start), (7, start + dt.timedelta(hours=1)), (None, start), (9, None)]
    rows += [(8, start + dt.timedelta(minutes=m)) for m in (1, 50, 59, 61, 100, 200)]
    df = spark.createDataFrame(rows, "userId bigint, detectedAt timestamp")
    bursts = {r.userId: r for r in buyer_alert_bursts(df).collect()}
    sliding = {r.userId: r.maxAlertsInHour for r in buyer_sliding_hour_alerts(df).collect()}
    users = {u for u, t in rows if u is not None and t is not None}
    assert bursts.keys() == sliding.keys() == users
    for user in users:
        times = sorted(t for u, t in rows if u == user)
        gaps = [(b - a).total_seconds() for a, b in zip(times, times[1:])]
        assert bursts[user].minGapSeconds == (min(gaps) if gaps else None)
        assert bursts[user].alerts == len(times)
        assert sliding[user] == max(sum(a <= t < a + dt.timedelta(hours=1) for t in times) for a in times)
    assert bursts[6].busiestHourAlerts == 2 and sliding[7] == 1 and bursts[8].busiestHourAlerts == 3 and sliding[8] == 4
