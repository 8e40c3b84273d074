"""Models over the histories, trained with Spark ML (distributed optimisation; only model
coefficients reach the driver).

* ``alert_risk_model``: logistic regression of "this order received an alert" on the
  amount, basket size, time of creation and the buyer's earlier days.
  One fifth of the orders, chosen by a hash of the order id, is held out for evaluation.
* ``order_kmeans_segments``: k-means segments of orders by amount (signed log scale) and
  basket size, standardised, with k-means|| initialisation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from orderlens.functions.timestamps import MICROS_PER_DAY, MICROS_PER_HOUR
from orderlens.operators.activity import alerted_order_ids
from orderlens.operators.order_state import first_events

RISK_FEATURES = [
    "logTotal", "items", "hourSin", "hourCos", "weekend", "buyerEarlierOrders", "buyerEarlierAlertShare",
    "buyerLogMeanTotal",
]


def signed_log(x: Column) -> Column:
    return F.signum(x) * F.log1p(F.abs(x))


def _hour_angle(ts: Column) -> Column:
    of_day = F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY)) / F.lit(float(MICROS_PER_HOUR))
    return of_day * (2.0 * 3.141592653589793 / 24.0)


def buyer_history(orders: DataFrame, alerts: DataFrame) -> DataFrame:
    """``userId``, ``day`` and what the buyer's earlier days had: orders, alerts and amount.

    Orders and alerts are summed by buyer and day first, so even a buyer with a large share of
    all orders has only as many rows as days.
    """
    placed = orders.select("userId", _day("createdAt").alias("day"), F.lit(1).alias("orders"), F.lit(0).alias("alerts"), F.col("total").cast("double").alias("amount"))
    raised = alerts.select("userId", _day("detectedAt").alias("day"), F.lit(0).alias("orders"), F.lit(1).alias("alerts"), F.lit(0.0).alias("amount"))
    days = placed.union(raised).where("userId IS NOT NULL AND day IS NOT NULL").groupBy("userId", "day")
    days = days.agg(*[F.sum(c).alias(c) for c in ("orders", "alerts", "amount")])
    before = W.partitionBy("userId").orderBy("day").rowsBetween(W.unboundedPreceding, -1)
    return days.select("userId", "day", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}Before") for c in ("orders", "alerts", "amount")])


def _day(time: str) -> Column:
    return F.floor(F.unix_micros(time) / MICROS_PER_DAY)


def risk_features(orders: DataFrame, alerts: DataFrame, holdout_share: int = 5) -> DataFrame:
    """One row per order with a label, a train/test split and the features.

    What is known of the buyer comes from earlier days only.  A missing amount, basket size, time or
    buyer counts as zero in the features.
    """
    labels = alerted_order_ids(alerts).withColumn("label", F.lit(1.0))
    labeled = first_events(orders).join(labels, "orderId", "left").fillna(0.0, ["label"]).withColumn("day", _day("createdAt"))
    joined = labeled.join(buyer_history(labeled, alerts), ["userId", "day"], "left")
    angle = _hour_angle(F.col("createdAt"))
    day_of_week = F.dayofweek(F.date_from_unix_date(F.col("day").cast("int")))
    split = F.when(F.pmod(F.xxhash64("orderId"), F.lit(holdout_share)) == 0, F.lit("test")).otherwise(F.lit("train"))
    earlier = F.when(F.col("ordersBefore") > 0, F.col("ordersBefore"))
    features = {
        "logTotal": signed_log(F.col("total").cast("double")),
        "items": F.col("itemCount").cast("double"),
        "hourSin": F.sin(angle),
        "hourCos": F.cos(angle),
        "weekend": day_of_week.isin(1, 7).cast("double"),
        "buyerEarlierOrders": F.log1p(F.col("ordersBefore").cast("double")),
        "buyerEarlierAlertShare": F.col("alertsBefore") / earlier,
        "buyerLogMeanTotal": signed_log(F.col("amountBefore") / earlier),
    }
    return joined.select(
        "orderId", "userId", "total", "itemCount", "createdAt", "label", split.alias("split"),
        *[F.coalesce(value, F.lit(0.0)).alias(name) for name, value in features.items()],
    )


@dataclass
class RiskModel:
    model: PipelineModel
    test_auc: float | None


def train_risk_model(features: DataFrame, reg: float = 0.01, max_iter: int = 50) -> RiskModel:
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=RISK_FEATURES, outputCol="raw", handleInvalid="skip"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=max_iter),
        ]
    )
    # Training and evaluation read the features several times; keep them for that span.
    kept = features.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = pipeline.fit(kept.where(F.col("split") == "train"))
        test = model.transform(kept.where(F.col("split") == "test"))
        auc = None
        if test.select("label").distinct().count() == 2:
            auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(test)
    finally:
        kept.unpersist()
    return RiskModel(model, auc)


def score_orders(model: RiskModel, features: DataFrame) -> DataFrame:
    scored = model.model.transform(features)
    return scored.select(
        "orderId", "userId", "total", F.col("itemCount").cast("int").alias("itemCount"), "createdAt",
        F.col("label").cast("int").alias("alerted"), "split",
        vector_to_array("probability")[1].alias("alertProbability"),
    )


def alert_risk_model(orders: DataFrame, alerts: DataFrame) -> DataFrame:
    """Train on the training split and score every order."""
    features = risk_features(orders, alerts)
    return score_orders(train_risk_model(features), features)


def segment_points(orders: DataFrame) -> DataFrame:
    """Orders with an amount and a basket size, as clustering points."""
    created = first_events(orders).where(F.col("total").isNotNull() & F.col("itemCount").isNotNull())
    return created.select(
        "orderId", "userId", "total", "itemCount",
        signed_log(F.col("total").cast("double")).alias("logTotal"),
        F.col("itemCount").cast("double").alias("items"),
    )


def fit_segments(points: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 30) -> PipelineModel:
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["logTotal", "items"], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="segment"),
        ]
    )
    return pipeline.fit(points)


def order_kmeans_segments(orders: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """K-means segment of each order by amount and basket size; null for orders without either."""
    points = segment_points(orders)
    model = fit_segments(points, k, seed, max_iter)
    placed = model.transform(points).select("orderId", "userId", "total", "itemCount", "segment")
    rest = first_events(orders).where(F.col("total").isNull() | F.col("itemCount").isNull())
    return placed.union(rest.select("orderId", "userId", "total", "itemCount", F.lit(None).cast("int")))
