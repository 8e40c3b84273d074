"""Per-order state: the creating event, the latest event, amendments and field-wise merges.

All of these are keyed by ``orderId`` and computed with ``groupBy`` and ``min``/``max``
over structs whose first fields are the ordering key.  Such aggregates combine
map-side, so even an order id holding a large share of the rows is reduced per
partition before the shuffle, unlike a per-key window that would sort every row of
the key in one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from orderlens.functions.timestamps import decode_time_parts_sql
from orderlens.schemas import CREATED, UPDATED


def _stored_first(stored_at: Column) -> list[Column]:
    """Struct prefix that sorts rows by storedAt ascending with a null storedAt last."""
    return [stored_at.isNull().alias("storedAtMissing"), stored_at.alias("storedAt")]


def _stored_last(stored_at: Column) -> list[Column]:
    """Struct prefix whose maximum is the latest storedAt, a null storedAt being oldest."""
    return [stored_at.isNotNull().alias("storedAtPresent"), stored_at.alias("storedAt")]


def creating_events(orders: DataFrame) -> DataFrame:
    """One row per order id: its CREATED row with the earliest storedAt (null last).

    Columns: orderId, userId, total, itemCount, createdAt, storedAt.
    """
    first = F.min(
        F.struct(*_stored_first(F.col("storedAt")), "userId", "total", "itemCount", "createdAt")
    ).alias("first")
    return (
        orders.where((F.col("eventType") == CREATED) & F.col("orderId").isNotNull())
        .groupBy("orderId")
        .agg(first)
        .select(
            "orderId", "first.userId", "first.total", "first.itemCount", "first.createdAt",
            "first.storedAt",
        )
    )


def first_events(orders: DataFrame) -> DataFrame:
    """One row per order id, as :func:`creating_events`, but with the earliest stored event of any
    type for orders without a CREATED row."""
    created = F.coalesce(F.col("eventType") == CREATED, F.lit(False))
    first = F.min(F.struct(~created, *_stored_first(F.col("storedAt")), "userId", "total", "itemCount", "createdAt")).alias("first")
    found = orders.where(F.col("orderId").isNotNull()).groupBy("orderId").agg(first)
    return found.select("orderId", "first.userId", "first.total", "first.itemCount", "first.createdAt", "first.storedAt")


def current_order_state(orders: DataFrame) -> DataFrame:
    """The whole latest row of each order by storedAt (null oldest) and its row count."""
    latest = F.max(
        F.struct(*_stored_last(F.col("storedAt")), "eventType", "userId", "total", "itemCount", "createdAt")
    ).alias("latest")
    return (
        orders.where(F.col("orderId").isNotNull())
        .groupBy("orderId")
        .agg(latest, F.count(F.lit(1)).alias("events"))
        .select(
            "orderId", "latest.eventType", "latest.storedAt", "latest.userId", "latest.total",
            "latest.itemCount", "latest.createdAt", "events",
        )
    )


def latest_non_null(field: str) -> Column:
    """Aggregate: the field's value from the latest row (by storedAt) where it is not null."""
    stamped = F.struct(*_stored_last(F.col("storedAt")), F.col(field).alias("value"))
    return F.max(F.when(F.col(field).isNotNull(), stamped))["value"]


MERGED_FIELDS = ["eventType", "userId", "total", "itemCount", "createdAt"]


def merge_order_fields(orders: DataFrame) -> DataFrame:
    """Field-wise latest values per order id; ``lastStoredAt`` is its greatest storedAt.

    The merge is associative, commutative and idempotent, so merging day folders in any
    order, or one folder twice, gives the same table.
    """
    return (
        orders.where(F.col("orderId").isNotNull())
        .groupBy("orderId")
        .agg(
            *[latest_non_null(f).alias(f) for f in MERGED_FIELDS],
            F.max("storedAt").alias("lastStoredAt"),
        )
    )


def order_version_history(orders: DataFrame) -> DataFrame:
    """Every state that an order went through, numbered in time, with the period it was valid.

    The state at a moment has the latest non-null value of each field stored up to then.  Events that
    change nothing add no version; the last one has no ``validTo``.  Events without ``storedAt`` are left out.
    """
    fields = ["userId", "total", "itemCount", "createdAt"]
    stored = orders.where(F.col("orderId").isNotNull() & F.col("storedAt").isNotNull())
    moments = stored.groupBy("orderId", "storedAt").agg(*[F.max(f).alias(f) for f in fields])
    in_time = W.partitionBy("orderId").orderBy("storedAt")
    states = moments.select("orderId", "storedAt", F.struct(*[F.last(f, ignorenulls=True).over(in_time).alias(f) for f in fields]).alias("state"))
    before = states.withColumn("before", F.lag("state").over(in_time))
    changes = before.where(F.col("before").isNull() | ~F.col("state").eqNullSafe(F.col("before")))
    return changes.select(
        "orderId", F.row_number().over(in_time).alias("version"), F.col("storedAt").alias("validFrom"),
        F.lead("storedAt").over(in_time).alias("validTo"), "state.*",
    )


def amended_orders(orders: DataFrame) -> DataFrame:
    """Orders with at least one UPDATED row, with their first and latest amount and size."""
    rows = orders.where(
        F.col("orderId").isNotNull() & F.col("eventType").isin(CREATED, UPDATED)
    )
    is_update = F.col("eventType") == UPDATED
    created_first = F.min(
        F.when(
            F.col("eventType") == CREATED,
            F.struct(*_stored_first(F.col("storedAt")), "total", "itemCount"),
        )
    )
    return (
        rows.groupBy("orderId")
        .agg(
            F.count_distinct(F.when(is_update, F.struct(*rows.columns))).alias("updates"),
            created_first.alias("first"),
            latest_non_null("total").alias("lastTotal"),
            latest_non_null("itemCount").alias("lastItemCount"),
        )
        .where(F.col("updates") > 0)
        .select(
            "orderId", "updates", F.col("first.total").alias("firstTotal"), "lastTotal",
            F.col("first.itemCount").alias("firstItemCount"), "lastItemCount",
        )
    )


# Reference SQL (DuckDB).  CREATING_EVENTS_SQL is a common table expression named
# ``creating`` that the reference SQL of other reports reuses; ties on storedAt are
# broken the way the struct aggregates above break them.
_CREATED_AT = decode_time_parts_sql("createdAt")

CREATING_EVENTS_SQL = (
    "creating AS (SELECT orderId, userId, total, itemCount, createdAt FROM ("
    " SELECT orderId, userId, total, itemCount, createdAt, row_number() OVER (PARTITION BY orderId"
    "  ORDER BY storedAt ASC NULLS LAST, userId ASC NULLS FIRST, total ASC NULLS FIRST,"
    "  itemCount ASC NULLS FIRST, createdAt ASC NULLS FIRST) AS rn FROM ("
    f"  SELECT orderId, storedAt, userId, total, itemCount, {_CREATED_AT} AS createdAt"
    "  FROM order_events WHERE eventType = 'CREATED' AND orderId IS NOT NULL)) WHERE rn = 1)"
)

CURRENT_ORDER_STATE_SQL = (
    "SELECT orderId, eventType, storedAt, userId, total, itemCount, createdAt, events FROM ("
    " SELECT *, count(*) OVER (PARTITION BY orderId) AS events, row_number() OVER (PARTITION BY orderId"
    "  ORDER BY storedAt DESC NULLS LAST, eventType DESC NULLS LAST, userId DESC NULLS LAST,"
    "  total DESC NULLS LAST, itemCount DESC NULLS LAST, createdAt DESC NULLS LAST) AS rn FROM ("
    "  SELECT eventType, storedAt, orderId, userId, total, itemCount,"
    f"  {_CREATED_AT} AS createdAt FROM order_events WHERE orderId IS NOT NULL)) WHERE rn = 1"
)


def _latest_sql(field: str, name: str, rows: str) -> str:
    return (
        f"{name} AS (SELECT orderId, {field} AS {name} FROM (SELECT orderId, {field}, row_number() OVER ("
        f"PARTITION BY orderId ORDER BY storedAt DESC NULLS LAST, {field} DESC) AS rn FROM {rows} "
        f"WHERE {field} IS NOT NULL) WHERE rn = 1)"
    )


AMENDED_ORDERS_SQL = (
    "WITH rows AS (SELECT DISTINCT * FROM order_events WHERE orderId IS NOT NULL"
    " AND eventType IN ('CREATED', 'UPDATED')), "
    "firsts AS (SELECT orderId, total AS firstTotal, itemCount AS firstItemCount FROM ("
    " SELECT orderId, total, itemCount, row_number() OVER (PARTITION BY orderId"
    "  ORDER BY storedAt ASC NULLS LAST, total ASC NULLS FIRST, itemCount ASC NULLS FIRST) AS rn"
    " FROM rows WHERE eventType = 'CREATED') WHERE rn = 1), "
    + _latest_sql("total", "lastTotal", "rows") + ", "
    + _latest_sql("itemCount", "lastItemCount", "rows") + ", "
    "ups AS (SELECT orderId, count(*) AS updates FROM rows WHERE eventType = 'UPDATED' GROUP BY orderId) "
    "SELECT u.orderId, u.updates, f.firstTotal, t.lastTotal, f.firstItemCount, i.lastItemCount "
    "FROM ups u LEFT JOIN firsts f USING (orderId) LEFT JOIN lastTotal t USING (orderId) "
    "LEFT JOIN lastItemCount i USING (orderId)"
)

UPSERT_CURRENT_ORDERS_SQL = (
    "WITH rows AS (SELECT eventType, storedAt, orderId, userId, total, itemCount, "
    f"{_CREATED_AT} AS createdAt FROM order_events WHERE orderId IS NOT NULL), "
    + ", ".join(_latest_sql(f, f"latest_{f}", "rows") for f in MERGED_FIELDS) + ", "
    "ids AS (SELECT orderId, max(storedAt) AS lastStoredAt FROM rows GROUP BY orderId) "
    "SELECT ids.orderId, " + ", ".join(f"latest_{f}.latest_{f} AS {f}" for f in MERGED_FIELDS)
    + ", ids.lastStoredAt FROM ids "
    + " ".join(f"LEFT JOIN latest_{f} USING (orderId)" for f in MERGED_FIELDS)
)

ORDER_VERSION_HISTORY_SQL = (
    f"WITH e AS (SELECT orderId, storedAt, userId, total, itemCount, {decode_time_parts_sql('createdAt')} AS createdAt "
    " FROM order_events WHERE orderId IS NOT NULL AND storedAt IS NOT NULL), "
    "m AS (SELECT orderId, storedAt, max(userId) AS userId, max(total) AS total, max(itemCount) AS itemCount, "
    " max(createdAt) AS createdAt FROM e GROUP BY ALL), "
    "s AS (SELECT orderId, storedAt, last_value(userId IGNORE NULLS) OVER w AS userId, last_value(total IGNORE NULLS) OVER w AS total, "
    " last_value(itemCount IGNORE NULLS) OVER w AS itemCount, last_value(createdAt IGNORE NULLS) OVER w AS createdAt "
    " FROM m WINDOW w AS (PARTITION BY orderId ORDER BY storedAt)), "
    "c AS (SELECT *, row_number() OVER w = 1 OR lag(userId) OVER w IS DISTINCT FROM userId OR lag(total) OVER w IS DISTINCT FROM total "
    " OR lag(itemCount) OVER w IS DISTINCT FROM itemCount OR lag(createdAt) OVER w IS DISTINCT FROM createdAt AS changed "
    " FROM s WINDOW w AS (PARTITION BY orderId ORDER BY storedAt)) "
    "SELECT orderId, (row_number() OVER w)::INT AS version, storedAt AS validFrom, lead(storedAt) OVER w AS validTo, "
    "userId, total, itemCount, createdAt FROM c WHERE changed WINDOW w AS (PARTITION BY orderId ORDER BY storedAt)"
)
