"""Declared schemas of the stored histories and the fraud-rule labels.

The histories are JSON Lines whose schema is always declared, never inferred.  Every
field is nullable.  Times are stored as integer arrays
``[year, month, day, hour, minute, second, nanos]`` and decoded on read.
"""

from pyspark.sql import types as T

ORDER_FIELDS = ["eventType", "storedAt", "orderId", "userId", "total", "itemCount", "createdAt"]
ALERT_FIELDS = ["eventType", "storedAt", "orderId", "userId", "total", "razones", "detectedAt"]
FOLDER_FIELDS = ["year", "month", "day"]

MONEY = T.DecimalType(18, 2)
TIME_PARTS = T.ArrayType(T.IntegerType())

STORED_ORDER_SCHEMA = T.StructType(
    [
        T.StructField("eventType", T.StringType()),
        T.StructField("storedAt", T.TimestampType()),
        T.StructField("orderId", T.LongType()),
        T.StructField("userId", T.LongType()),
        T.StructField("total", MONEY),
        T.StructField("itemCount", T.IntegerType()),
        T.StructField("createdAt", TIME_PARTS),
    ]
)

STORED_ALERT_SCHEMA = T.StructType(
    [
        T.StructField("eventType", T.StringType()),
        T.StructField("storedAt", T.TimestampType()),
        T.StructField("orderId", T.LongType()),
        T.StructField("userId", T.LongType()),
        T.StructField("total", MONEY),
        T.StructField("razones", T.ArrayType(T.StringType())),
        T.StructField("detectedAt", TIME_PARTS),
    ]
)

FOLDER_SCHEMA = T.StructType([T.StructField(name, T.IntegerType()) for name in FOLDER_FIELDS])

# Fraud-rule labels, exactly as the alerting service writes them (composed Unicode).
AMOUNT_REASON = "Monto alto (> $500.00)"
ITEMS_REASON = "Cantidad inusual de ítems"
PATTERN_REASON = "Patrón sospechoso"

# Rule parameters: an amount strictly above AMOUNT_LIMIT, or at least ITEMS_LIMIT items,
# fires a rule; when no rule fires, or otherwise with PATTERN_SHARE probability, the
# pattern reason is added.
AMOUNT_LIMIT = "500.00"
ITEMS_LIMIT = 8
PATTERN_SHARE = 0.35

CREATED = "CREATED"
UPDATED = "UPDATED"
ALERT = "ALERT"
