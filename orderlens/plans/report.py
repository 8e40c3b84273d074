"""The report job: read the order and alert histories, compute the summary and three
ranked reports, write five report folders and print them.

Folders written directly under the output path (used verbatim):

=========================  ===================================================
``batch-report-json``      the one-row summary as JSON
``batch-report-csv``       the one-row summary as CSV with a header
``top-users-by-alerts``    buyers with the most alerts (CSV)
``highest-order-totals``   largest order rows by amount (CSV)
``alert-reason-frequency`` occurrences of each alert reason (CSV)
=========================  ===================================================

Each folder holds one part file and is replaced on a rerun.  Over Parquet tables the job
scans the orders twice (summary, largest orders) and the alerts three times (summary,
top users, reasons), reading only the needed columns; over JSON histories it parses each
history once and caches the needed columns for the job.  The small results are cached so
that writing and printing reuse them.

Run it as ``python -m orderlens.plans.report --ordersPath=... --alertsPath=...
--outputPath=... --topN=10`` (a path may list several roots separated by commas, such as
``orders,orders-bulk``); a missing argument falls back to the environment
variables ``ORDERLENS_ORDERS_PATH``, ``ORDERLENS_ALERTS_PATH``, ``ORDERLENS_OUTPUT_PATH``
and ``ORDERLENS_TOP_N``, then to ``orders``, ``alerts``, ``output`` and 10.
"""

from __future__ import annotations

import os
import sys
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from orderlens.operators.metrics import report_summary
from orderlens.operators.normalize import normalize_orders
from orderlens.operators.rankings import (
    DEFAULT_TOP_N,
    highest_order_totals,
    resolve_top_n,
    top_users_by_alerts,
)
from orderlens.operators.reasons import alert_reason_frequency
from orderlens.sources.history import read_stored_alerts, read_stored_orders
from orderlens.sources.sinks import write_csv_report, write_json_report
from orderlens.sources.workspace import described

REPORT_FOLDERS = (
    "batch-report-json",
    "batch-report-csv",
    "top-users-by-alerts",
    "highest-order-totals",
    "alert-reason-frequency",
)

_ENV = {
    "ordersPath": "ORDERLENS_ORDERS_PATH",
    "alertsPath": "ORDERLENS_ALERTS_PATH",
    "outputPath": "ORDERLENS_OUTPUT_PATH",
    "topN": "ORDERLENS_TOP_N",
}
_DEFAULTS = {"ordersPath": "orders", "alertsPath": "alerts", "outputPath": "output", "topN": str(DEFAULT_TOP_N)}


@dataclass(frozen=True)
class ReportConfig:
    orders_path: str
    alerts_path: str
    output_path: str
    top_n: int = DEFAULT_TOP_N

    @classmethod
    def resolve(cls, argv: list[str] | None = None, environ: dict[str, str] | None = None) -> ReportConfig:
        """Settings from ``--name=value`` arguments, then the environment, then defaults."""
        environ = dict(os.environ) if environ is None else environ
        given = {}
        for arg in argv or []:
            if arg.startswith("--") and "=" in arg:
                name, value = arg[2:].split("=", 1)
                given[name] = value

        def setting(name: str) -> str:
            if name in given:
                return given[name]
            if _ENV[name] in environ:
                return environ[_ENV[name]]
            return _DEFAULTS[name]

        return cls(
            orders_path=setting("ordersPath"),
            alerts_path=setting("alertsPath"),
            output_path=setting("outputPath"),
            top_n=resolve_top_n(setting("topN")),
        )


@dataclass
class Reports:
    summary: DataFrame
    top_users: DataFrame
    highest_totals: DataFrame
    reason_frequency: DataFrame

    def frames(self) -> list[DataFrame]:
        return [self.summary, self.top_users, self.highest_totals, self.reason_frequency]


def build_reports(
    stored_orders: DataFrame, stored_alerts: DataFrame, top_n: int = DEFAULT_TOP_N, decoded: bool = False
) -> Reports:
    """The four lazy reports over stored order and alert events (``decoded`` when the
    orders' createdAt is already a timestamp)."""
    orders = stored_orders if decoded else normalize_orders(stored_orders)
    alerts = stored_alerts
    return Reports(
        summary=report_summary(orders, alerts),
        top_users=top_users_by_alerts(alerts, top_n),
        highest_totals=highest_order_totals(orders, top_n),
        reason_frequency=alert_reason_frequency(alerts),
    )


def materialize(spark: SparkSession, reports: Reports) -> Reports:
    """Compute each report once: the summary row is brought back and re-created as a
    one-row table, and the ranked reports (bounded by top-N or the number of reasons)
    are cached so that writing and printing do not rescan the histories."""
    with described(spark, "orderlens report: summary"):
        row = reports.summary.first()
    summary = spark.createDataFrame([row], reports.summary.schema)
    cached = [df.persist(StorageLevel.MEMORY_AND_DISK) for df in reports.frames()[1:]]
    return Reports(summary, *cached)


def write_reports(reports: Reports, output_path: str) -> None:
    base = output_path.rstrip("/")
    spark = reports.summary.sparkSession
    writes = [
        (write_json_report, reports.summary, "batch-report-json"),
        (write_csv_report, reports.summary, "batch-report-csv"),
        (write_csv_report, reports.top_users, "top-users-by-alerts"),
        (write_csv_report, reports.highest_totals, "highest-order-totals"),
        (write_csv_report, reports.reason_frequency, "alert-reason-frequency"),
    ]
    for write, df, folder in writes:
        with described(spark, f"orderlens report: write {folder}"):
            write(df, f"{base}/{folder}")


def show_reports(reports: Reports) -> None:
    """Print the four reports with titles, cells uncut, 20 rows each at most."""
    titles = ["Summary", "Top users by alerts", "Highest order totals", "Alert reason frequency"]
    for title, df in zip(titles, reports.frames()):
        print(f"==== {title} ====", flush=True)
        df.show(20, truncate=False)


ORDER_REPORT_COLUMNS = ["orderId", "userId", "total", "itemCount", "createdAt"]
ALERT_REPORT_COLUMNS = ["orderId", "userId", "razones"]


def run_report(
    spark: SparkSession,
    stored_orders: DataFrame,
    stored_alerts: DataFrame,
    output_path: str,
    top_n=DEFAULT_TOP_N,
    show: bool = True,
    parse_once: bool = False,
) -> DataFrame:
    """Compute, write and print the reports; returns the one-row summary.

    With ``parse_once`` (used for JSON histories, whose parsing dominates the cost) the
    decoded columns the reports need are cached, memory first then local disk, for the
    duration of the job, so each history is parsed once instead of two or three times.
    """
    cached = []
    if parse_once:
        stored_orders = _keep(normalize_orders(stored_orders).select(*ORDER_REPORT_COLUMNS), cached)
        stored_alerts = _keep(stored_alerts.select(*ALERT_REPORT_COLUMNS), cached)
    try:
        reports = materialize(spark, build_reports(stored_orders, stored_alerts, resolve_top_n(top_n), decoded=parse_once))
        cached.extend(reports.frames()[1:])
        write_reports(reports, output_path)
        if show:
            show_reports(reports)
    finally:
        for df in cached:
            df.unpersist()
    return reports.summary


def _keep(df: DataFrame, cached: list) -> DataFrame:
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    cached.append(kept)
    return kept


def _roots(paths: str) -> list[str]:
    """History roots from a comma-separated list (for example both layouts)."""
    return [p.strip() for p in paths.split(",") if p.strip()]


def run_report_job(spark: SparkSession, config: ReportConfig, show: bool = True) -> DataFrame:
    """Read both JSON histories with their declared schemas and run the report."""
    return run_report(
        spark,
        read_stored_orders(spark, _roots(config.orders_path)),
        read_stored_alerts(spark, _roots(config.alerts_path)),
        config.output_path,
        config.top_n,
        show=show,
        parse_once=True,
    )


def main(argv: list[str] | None = None) -> None:
    config = ReportConfig.resolve(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName("orderlens-report").getOrCreate()
    try:
        run_report_job(spark, config)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
