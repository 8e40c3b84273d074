"""Stream sinks: a keyed update log and helpers to run a query to the end of its input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.utils import AnalysisException

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class KeyedUpdateLog:
    """A result table keyed by ``keys``, fed by a streaming aggregation in update mode.

    Each micro-batch writes its changed rows to ``<path>/epoch=<id>``, replacing that
    folder, so a micro-batch replayed after a failure rewrites the same rows.  Readers
    take, per key, the row of the highest epoch.  ``compact`` writes the current result
    as a snapshot under ``<path>-snapshots/upto=<epoch>``; later reads start from the
    newest snapshot and read only the epochs after it.  This happens after every
    ``compact_every`` micro-batches.
    """

    def __init__(self, path: str, keys: list[str], compact_every: int = 50):
        self.path = path.rstrip("/")
        self.snapshots = f"{self.path}-snapshots"
        self.keys = list(keys)
        self.compact_every = compact_every

    def write_batch(self, batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/epoch={int(epoch_id)}")
        if (epoch_id + 1) % self.compact_every == 0:
            self.compact(batch.sparkSession)

    def _read(self, spark: SparkSession, path: str) -> DataFrame | None:
        try:
            return spark.read.parquet(path)
        except AnalysisException:
            return None

    def current(self, spark: SparkSession) -> DataFrame | None:
        log = self._read(spark, self.path)
        if log is None:
            return None
        snapshots = self._read(spark, self.snapshots)
        if snapshots is not None:
            upto = snapshots.agg(F.max("upto")).first()[0]
            base = snapshots.where(F.col("upto") == upto).drop("upto").withColumn("epoch", F.lit(upto))
            log = base.unionByName(log.where(F.col("epoch") > upto).select(*base.columns))
        value_cols = [c for c in log.columns if c not in self.keys and c != "epoch"]
        latest = F.max(F.struct(F.col("epoch"), *[F.col(c) for c in value_cols])).alias("latest")
        # A null key is its own group.
        return log.groupBy(*self.keys).agg(latest).select(
            *self.keys, *[F.col(f"latest.{c}").alias(c) for c in value_cols]
        )

    def compact(self, spark: SparkSession) -> None:
        """Write the current result as a snapshot up to the newest epoch."""
        log = self._read(spark, self.path)
        if log is None:
            return
        newest = log.agg(F.max("epoch")).first()[0]
        self.current(spark).write.mode("overwrite").parquet(f"{self.snapshots}/upto={int(newest)}")


def start_with_disk_state(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query over everything available, with its state in RocksDB instead of executor memory.

    A query takes the setting over when it starts, so the session gets its own back.
    """
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.trigger(availableNow=True).start()
    finally:
        spark.conf.set(STATE_STORE, before)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error

