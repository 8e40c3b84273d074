"""Typed history tables stored as Parquet under one base folder.

A base folder holds ``order_events``, ``alert_events``, ``history_lines`` and
``generator_settings``.  Paths are treated as opaque URIs (local, HDFS or object store).
"""

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{str(base).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def order_events(spark: SparkSession, base: str) -> DataFrame:
    """Stored order events with their day folder (``year``, ``month``, ``day``)."""
    return read_table(spark, base, "order_events")


def alert_events(spark: SparkSession, base: str) -> DataFrame:
    """Stored alert events with their day folder (``year``, ``month``, ``day``)."""
    return read_table(spark, base, "alert_events")


def history_lines(spark: SparkSession, base: str) -> DataFrame:
    """Raw history lines with the URI of the file each came from."""
    return read_table(spark, base, "history_lines")


def generator_settings(spark: SparkSession, base: str) -> DataFrame:
    """Requests for synthetic histories."""
    return read_table(spark, base, "generator_settings")
