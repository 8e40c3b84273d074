"""Readers of day-partitioned JSON Lines histories.

Both layouts are read alike: one event per file
(``orders/year=YYYY/month=MM/day=DD/order-<stamp>-<orderId>.json``) and bulk chunks
(``orders-bulk/year=YYYY/month=MM/day=DD/part-NNNNN.json``).  The schema is always
declared.  Parsing is permissive: a line that is not JSON becomes an all-null row, a
value of the wrong type becomes null, blank lines are skipped, unknown keys are ignored
and a line holding a JSON array of objects gives one row per object.  The day folder
is read from the path by partition discovery.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from orderlens.schemas import FOLDER_SCHEMA, STORED_ALERT_SCHEMA, STORED_ORDER_SCHEMA

# No timestampFormat: Spark's default parsing reads both "yyyy-MM-dd HH:mm:ss" and the
# "T"-separated form.
_JSON_OPTIONS = {"mode": "PERMISSIVE", "timeZone": "UTC"}


def _with_folders(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + FOLDER_SCHEMA.fields)


def read_stored_events(spark: SparkSession, paths: str | list[str], schema: T.StructType) -> DataFrame:
    """Read stored events under one or more history roots, keeping the day folder.

    Each root is its own partitioned layout, so several roots are read one by one and
    unioned (Spark refuses sibling partition roots in a single read).
    """
    roots = [paths] if isinstance(paths, str) else list(paths)
    reader = spark.read.schema(_with_folders(schema)).options(**_JSON_OPTIONS).option("recursiveFileLookup", "false")
    frames = [reader.json(root) for root in roots]
    result = frames[0]
    for more in frames[1:]:
        result = result.unionByName(more)
    return result


def read_stored_orders(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Stored order events (``createdAt`` still an array) with ``year``, ``month``, ``day``."""
    return read_stored_events(spark, paths, STORED_ORDER_SCHEMA)


def read_stored_alerts(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Stored alert events (``detectedAt`` still an array) with ``year``, ``month``, ``day``."""
    return read_stored_events(spark, paths, STORED_ALERT_SCHEMA)


def read_orders(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Typed orders: the seven stored fields with ``createdAt`` decoded."""
    from orderlens.operators.normalize import normalize_orders

    return normalize_orders(read_stored_orders(spark, paths))


def read_alerts(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Typed alerts: the seven stored fields with ``detectedAt`` decoded."""
    from orderlens.operators.normalize import normalize_alerts

    return normalize_alerts(read_stored_alerts(spark, paths))


def _read_layouts(spark: SparkSession, base: str, kind: str, schema: T.StructType) -> DataFrame:
    """Stored events of one history under ``base`` from both layouts, ``<kind>/`` (one
    event per file) and ``<kind>-bulk/`` (chunks).  Each layout is its own partitioned
    root, so they are read separately and unioned; a missing layout is skipped."""
    if kind not in ("orders", "alerts"):
        raise ValueError(f"unknown history {kind!r}; expected 'orders' or 'alerts'")
    found = []
    for root in (f"{base.rstrip('/')}/{kind}", f"{base.rstrip('/')}/{kind}-bulk"):
        try:
            found.append(read_stored_events(spark, root, schema))
        except AnalysisException as error:
            if "PATH_NOT_FOUND" not in str(error):
                raise
    if not found:
        raise FileNotFoundError(f"no {kind} history under {base}")
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def read_history_orders(spark: SparkSession, base: str) -> DataFrame:
    """Stored orders from every layout under ``base``, with their day folder."""
    return _read_layouts(spark, base, "orders", STORED_ORDER_SCHEMA)


def read_history_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Stored alerts from every layout under ``base``, with their day folder."""
    return _read_layouts(spark, base, "alerts", STORED_ALERT_SCHEMA)
