"""Synthetic order and alert histories, generated in parallel and reproducibly.

Every random value is a keyed draw ``u(seed, orderId, tag)`` (see
``orderlens.functions.draws``), so a setting yields the same rows whatever the number
of machines or partitions.  Order ids ``1..n`` are produced in blocks: each setting is
cut into blocks of ``block_size`` ids, the blocks are spread over tasks, and every task
expands its blocks; no task ever holds more than one block's ids at a time.

Distributions (u, v, w uniform on [0, 1)):

* ``userId`` uniform on ``1..user_count``;
* ``createdAt``: ``base_date`` minus a uniform ``0..days_span-1`` days, at a uniform
  whole-microsecond time of day (UTC);
* ``total = 15 + 285u`` plus ``1000v`` for a fifth of the orders, half up to cents;
* ``itemCount`` uniform on 1..3 for 70% of orders, 4..8 for 25%, 9..20 for 5%;
* ``storedAt``: ``createdAt`` cut to the second plus 0..299 seconds;
* an alert with probability ``alert_rate``, detected 0..599 s after creation and stored
  0..59 s after detection, filed under the order's creation day, with the rule reasons.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.draws import pick, uniform
from orderlens.functions.timestamps import MICROS_PER_DAY, MICROS_PER_SECOND, utc_date
from orderlens.operators.reasons import rule_reasons
from orderlens.schemas import ALERT, CREATED

DEFAULTS = {
    "orders_count": 10_000,
    "user_count": 100,
    "alert_rate": 0.05,
    "seed": 42,
    "days_span": 30,
    "chunk_size": 5_000,
}

SETTING_COLUMNS = ["setting_id", "n", "users", "rate", "seed", "base_date", "span", "chunk"]


def effective_settings(settings: DataFrame) -> DataFrame:
    """Null settings take defaults; counts, span and chunk size below 1 become 1; the rate
    is rounded half up to four decimals and clamped to [0, 1]."""
    def at_least_one(name: str) -> Column:
        return F.greatest(F.coalesce(F.col(name).cast("long"), F.lit(DEFAULTS[name])), F.lit(1))

    rate = F.round(F.coalesce(F.col("alert_rate").cast("double"), F.lit(DEFAULTS["alert_rate"])), 4)
    return settings.select(
        "setting_id",
        at_least_one("orders_count").alias("n"),
        at_least_one("user_count").alias("users"),
        F.least(F.greatest(rate, F.lit(0.0)), F.lit(1.0)).alias("rate"),
        F.coalesce(F.col("seed").cast("long"), F.lit(DEFAULTS["seed"])).alias("seed"),
        F.col("base_date").cast("date").alias("base_date"),
        at_least_one("days_span").cast("int").alias("span"),
        at_least_one("chunk_size").cast("int").alias("chunk"),
    )


def order_ids(settings: DataFrame, block_size: int = 50_000, tasks: int | None = None) -> DataFrame:
    """Rows ``(setting columns..., orderId)`` for ids 1..n of every effective setting."""
    blocks = settings.select(
        *SETTING_COLUMNS,
        F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / block_size).cast("long"))).alias("block"),
    )
    # The settings are a small control table; four blocks to a task.
    tasks = tasks or (settings.agg(F.sum(F.ceil(F.col("n") / block_size))).first()[0] or 0) // 4 + 1
    # An explicit partition count keeps adaptive execution from folding the small block
    # table back into one task.
    spread = blocks.repartition(tasks, "setting_id", "block")
    first = F.col("block") * block_size + 1
    last = F.least((F.col("block") + 1) * block_size, F.col("n"))
    return spread.select(*SETTING_COLUMNS, F.explode(F.sequence(first, last)).alias("orderId"))


def _draw(tag: str) -> Column:
    return uniform(F.col("seed"), F.col("orderId"), tag)


def _pick(tag: str, n) -> Column:
    return pick(F.col("seed"), F.col("orderId"), tag, n)


def order_columns() -> list[Column]:
    """Generated order columns over ``seed``, ``orderId``, ``users``, ``base_date`` and ``span``."""
    created_micros = (
        (F.unix_date("base_date") - _pick("day", F.col("span"))).cast("long") * MICROS_PER_DAY
        + _pick("time", MICROS_PER_DAY)
    )
    extra = F.when(_draw("high") < 0.2, _draw("extra") * 1000.0).otherwise(F.lit(0.0))
    total = F.round(F.lit(15.0) + _draw("amount") * 285.0 + extra, 2).cast("decimal(18,2)")
    band = _draw("basket")
    items = (
        F.when(band < 0.70, 1 + _pick("items", 3))
        .when(band < 0.95, 4 + _pick("items", 5))
        .otherwise(9 + _pick("items", 12))
        .cast("int")
    )
    stored_seconds = F.floor(created_micros / MICROS_PER_SECOND) + _pick("stored", 300)
    return [
        (1 + _pick("user", F.col("users"))).alias("userId"),
        total.alias("total"),
        items.alias("itemCount"),
        F.timestamp_micros(created_micros).alias("createdAt"),
        F.timestamp_seconds(stored_seconds).alias("storedAt"),
    ]


def generate_orders(settings: DataFrame, block_size: int = 50_000) -> DataFrame:
    """One typed order per id of each request; keeps ``rate`` and ``chunk`` for later steps."""
    ids = order_ids(effective_settings(settings), block_size)
    return ids.select("setting_id", "seed", "rate", "chunk", "orderId", *order_columns())


def derive_alerts(orders: DataFrame, rate: Column | float, seed: Column | int) -> DataFrame:
    """At most one alert per order, independently with probability ``rate``.

    ``orders`` needs orderId, userId, total, itemCount and createdAt.  The result has
    the stored alert columns with ``detectedAt`` as a timestamp, plus the creation-day
    folder (``year``, ``month``, ``day``) the alert is filed under.
    """
    rate_col = rate if isinstance(rate, Column) else F.lit(float(rate))
    seed_col = seed if isinstance(seed, Column) else F.lit(int(seed)).cast("long")
    key = F.col("orderId")
    detected = F.unix_micros("createdAt") + pick(seed_col, key, "detect", 600) * MICROS_PER_SECOND
    stored = F.floor(detected / MICROS_PER_SECOND) + pick(seed_col, key, "alert-stored", 60)
    created_day = utc_date(F.col("createdAt"))
    reasons = rule_reasons(F.col("total"), F.col("itemCount"), uniform(seed_col, key, "pattern"))
    return orders.where(uniform(seed_col, key, "alert") < rate_col).select(
        F.lit(ALERT).alias("eventType"),
        F.timestamp_seconds(stored).alias("storedAt"),
        "orderId",
        "userId",
        "total",
        reasons.alias("razones"),
        F.timestamp_micros(detected).alias("detectedAt"),
        F.year(created_day).alias("year"),
        F.month(created_day).alias("month"),
        F.dayofmonth(created_day).alias("day"),
    )


def order_events(orders: DataFrame) -> DataFrame:
    """Generated orders as typed CREATED events."""
    return orders.select(
        F.lit(CREATED).alias("eventType"), "storedAt", "orderId", "userId", "total", "itemCount", "createdAt"
    )
