"""A current-orders table keyed by ``orderId``, maintained by merging day folders.

The table keeps, for every field, the latest non-null value together with the
``storedAt`` it came from, so merges are associative, commutative and idempotent:
merging folders in any order, or one folder twice, gives the same table.  A commit
writes only the orders of its own folders and then records these folders in a progress
log; a job that stops between the two simply redoes that commit, and a restarted job
resumes from the first folder not yet merged.  Readers merge the commits; compacting writes
the merged table as a commit of its own, from which later reads start.

Layout under the table path::

    state/version=<k>/    Parquet, one row per orderId of commit k
    progress/version=<k>/ Parquet rows (year, month, day) merged in commit k, or one row
                          with ``compacted`` true
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from orderlens.operators.order_state import MERGED_FIELDS
from orderlens.sources.workspace import described

FOLDER = ["year", "month", "day"]
PROGRESS = "year int, month int, day int, compacted boolean"


def _stamped(field: str) -> F.Column:
    stamp = F.struct(
        F.col("storedAt").isNotNull().alias("present"), F.col("storedAt").alias("storedAt"),
        F.col(field).alias("value"),
    )
    return F.when(F.col(field).isNotNull(), stamp).alias(field)


def folder_predicate(folders: list[tuple[int, int, int]]) -> F.Column:
    """``year``/``month``/``day`` equal to one of ``folders``, as plain comparisons that
    Spark pushes into the scan (partition pruning on a day-partitioned source)."""
    conditions = [
        (F.col("year") == y) & (F.col("month") == m) & (F.col("day") == d) for y, m, d in folders
    ]
    return reduce(lambda a, b: a | b, conditions, F.lit(False))


def to_state_rows(orders: DataFrame) -> DataFrame:
    """Typed order rows (non-null orderId) in the table's mergeable form."""
    return orders.where(F.col("orderId").isNotNull()).select(
        "orderId", *[_stamped(f) for f in MERGED_FIELDS], F.col("storedAt").alias("lastStoredAt")
    )


def merge_state(state_rows: DataFrame) -> DataFrame:
    """Combine mergeable rows to one row per orderId (per field the latest value)."""
    return state_rows.groupBy("orderId").agg(
        *[F.max(f).alias(f) for f in MERGED_FIELDS], F.max("lastStoredAt").alias("lastStoredAt")
    )


def current_view(state: DataFrame) -> DataFrame:
    """The table as users see it: orderId, the five fields and lastStoredAt."""
    return state.select("orderId", *[F.col(f"{f}.value").alias(f) for f in MERGED_FIELDS], "lastStoredAt")


class CurrentOrdersTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._live: list[int] | None = None

    def _progress(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.path}/progress")
        except AnalysisException:
            return None

    def merged_folders(self) -> set[tuple[int, int, int]]:
        progress = self._progress()
        if progress is None:
            return set()
        merged = progress.where("NOT compacted").select(*FOLDER).distinct()
        return {(r.year, r.month, r.day) for r in merged.collect()}

    def live_versions(self) -> list[int]:
        """The commits that make up the table: the last compacted one and those after it
        (read from the progress log once, then tracked)."""
        if self._live is None:
            progress = self._progress()
            commits = [] if progress is None else progress.groupBy("version").agg(F.max("compacted").alias("whole")).collect()
            start = max((r.version for r in commits if r.whole), default=0)
            self._live = sorted(r.version for r in commits if r.version >= start)
        return self._live

    def latest_version(self) -> int | None:
        return max(self.live_versions(), default=None)

    def state(self) -> DataFrame | None:
        live = self.live_versions()
        if not live:
            return None
        rows = self.spark.read.parquet(*[f"{self.path}/state/version={v}" for v in live])
        return rows if len(live) == 1 else merge_state(rows)

    def current(self) -> DataFrame:
        state = self.state()
        if state is None:
            raise ValueError(f"no folder has been merged into {self.path} yet")
        return current_view(state)

    def _commit(self, rows: DataFrame, progress: list[tuple], what: str) -> int:
        version = max(self.live_versions(), default=-1) + 1
        with described(self.spark, f"orderlens current orders: commit {version} ({what})"):
            rows.write.mode("overwrite").parquet(f"{self.path}/state/version={version}")
            log = self.spark.createDataFrame(progress, PROGRESS).coalesce(1)
            log.write.mode("overwrite").parquet(f"{self.path}/progress/version={version}")
        return version

    def merge(self, orders: DataFrame, folders: list[tuple[int, int, int]]) -> int:
        """Merge the rows of ``orders`` from ``folders`` (``year``/``month``/``day``
        columns) in one commit; returns the new version."""
        incoming = merge_state(to_state_rows(orders.where(folder_predicate(folders))))
        version = self._commit(incoming, [(*f, False) for f in folders], f"{len(folders)} folders")
        self._live = [*self.live_versions(), version]
        return version

    def compact(self) -> None:
        """Write the merged table as one commit, so that reads need no earlier one."""
        if len(self.live_versions()) > 1:
            self._live = [self._commit(self.state(), [(None, None, None, True)], "compacted")]


def upsert_day_folders(
    spark: SparkSession, table_path: str, orders: DataFrame, folders_per_commit: int = 1, compact_after: int = 30
) -> DataFrame:
    """Merge every day folder of ``orders`` not yet in the table, in (year, month, day)
    order, ``folders_per_commit`` folders per commit; returns the current table.

    The table is compacted whenever ``compact_after`` commits have gathered.  The list of day
    folders (one row per calendar day) is brought to the driver to drive the commits; the rows
    themselves never leave the executors.
    """
    table = CurrentOrdersTable(spark, table_path)
    done = table.merged_folders()
    folders = sorted(
        (r.year, r.month, r.day)
        for r in orders.select(*FOLDER).distinct().collect()
        if (r.year, r.month, r.day) not in done
    )
    step = max(int(folders_per_commit), 1)
    for start in range(0, len(folders), step):
        table.merge(orders, folders[start:start + step])
        if len(table.live_versions()) > compact_after:
            table.compact()
    if table.latest_version() is None:
        return current_view(to_state_rows(orders.limit(0)))
    return table.current()
