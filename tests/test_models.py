"""Models: held-out accuracy on rows built by the test, and nearest-centre assignment."""

import datetime as dt
import random
from decimal import Decimal

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from orderlens.operators import models

ORDER_SCHEMA = "eventType string, storedAt timestamp, orderId bigint, userId bigint, total decimal(18,2), " \
               "itemCount int, createdAt timestamp"


def _orders(spark, n, seed=1):
    rnd = random.Random(seed)
    rows = []
    for i in range(1, n + 1):
        total = Decimal(str(round(rnd.uniform(10, 1200), 2)))
        items = rnd.randint(1, 12)
        t = dt.datetime(2026, 3, 1) + dt.timedelta(seconds=rnd.randint(0, 30 * 86400))
        rows.append(("CREATED", t, i, rnd.randint(1, 50), total, items, t))
    return spark.createDataFrame(rows, ORDER_SCHEMA)


def test_risk_model_held_out(spark):
    # Made-up history: large orders are alerted, with a little noise.
    orders = _orders(spark, 4000)
    rnd = random.Random(2)
    alert_ids = [(r.orderId, r.userId, r.createdAt) for r in orders.collect() if (float(r.total) > 700) != (rnd.random() < 0.05)]
    alerts = spark.createDataFrame(alert_ids, "orderId bigint, userId bigint, detectedAt timestamp")
    features = models.risk_features(orders, alerts)
    model = models.train_risk_model(features)
    assert model.test_auc is not None and model.test_auc > 0.9
    scored = models.score_orders(model, features)
    assert scored.count() == 4000
    assert scored.where("alertProbability < 0 OR alertProbability > 1").count() == 0
    assert set(r.split for r in scored.select("split").distinct().collect()) == {"train", "test"}


def test_segments_assign_nearest_centre(spark):
    orders = _orders(spark, 3000, seed=3)
    points = models.segment_points(orders)
    model = models.fit_segments(points, k=3)
    centres = np.array(model.stages[-1].clusterCenters())
    got = model.transform(points).select(vector_to_array("features").alias("f"), "segment").collect()
    for row in got:
        distances = ((centres - np.array(row.f)) ** 2).sum(axis=1)
        assert distances[row.segment] <= distances.min() + 1e-9
    segments = models.order_kmeans_segments(orders, k=3)
    assert segments.count() == 3000
    assert segments.select(F.countDistinct("segment")).first()[0] == 3


def test_every_order_is_scored_from_earlier_days_only(spark):
    # Made-up orders with missing values; the last is of a later day.
    day = [dt.datetime(2026, 3, d, 12) for d in (1, 2, 3, 4)]
    rows = [
        ("CREATED", day[0], 1, 7, Decimal("10.00"), 1, day[0]), ("CREATED", day[1], 2, 7, None, None, day[1]), ("UPDATED", day[1], 3, None, None, 2, None),
        ("CREATED", day[2], 4, 7, Decimal("30.00"), 3, day[2]), ("CREATED", day[3], 5, 7, Decimal("9.00"), 9, day[3]),
    ]
    alerts = spark.createDataFrame([(1, 7, day[1]), (5, 7, day[3])], "orderId bigint, userId bigint, detectedAt timestamp")
    full = spark.createDataFrame(rows, ORDER_SCHEMA)
    found = {r.orderId: r for r in models.risk_features(full, alerts).collect()}
    before = {r.orderId: r for r in models.risk_features(full.where("orderId < 5"), alerts.where("orderId < 5")).collect()}
    assert sorted(found) == [1, 2, 3, 4, 5] and all(found[k] == before[k] for k in before)
    assert found[4].buyerEarlierAlertShare == 0.5 and found[1].buyerEarlierAlertShare == 0.0
    segments = {r.orderId: r.segment for r in models.order_kmeans_segments(full, k=2).collect()}
    assert len(segments) == 5 and segments[2] is None and segments[3] is None and segments[1] is not None
