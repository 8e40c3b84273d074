"""Command line for writing one synthetic history.

``python -m orderlens.plans.generate --ordersCount=10000 --userCount=100 --alertRate=0.05
--outputBasePath=generated-data --seed=42 --baseDate=2026-04-24 --daysSpan=30 --chunkSize=5000``

Writes ``orders-bulk/`` and ``alerts-bulk/`` under the output base (replacing both) and
prints how many orders and alerts were written.  Missing or unreadable numbers take the
defaults; counts, span and chunk size below 1 become 1, and the rate is rounded to four
decimals and clamped to [0, 1].  ``baseDate`` is required, so a seed always gives the
same history.
"""

from __future__ import annotations

import datetime as dt
import sys

from pyspark.sql import SparkSession

from orderlens.operators.synthetic import DEFAULTS
from orderlens.plans.history_jobs import write_generated_history

_NUMBERS = {
    "ordersCount": ("orders_count", int),
    "userCount": ("user_count", int),
    "alertRate": ("alert_rate", float),
    "seed": ("seed", int),
    "daysSpan": ("days_span", int),
    "chunkSize": ("chunk_size", int),
}
SETTINGS_SCHEMA = (
    "setting_id bigint, orders_count bigint, user_count bigint, alert_rate double, seed bigint, "
    "base_date date, days_span int, chunk_size int"
)


def parse_arguments(argv: list[str]) -> tuple[dict, str]:
    """Generator settings and the output base from ``--name=value`` arguments."""
    given = {}
    for arg in argv:
        if arg.startswith("--") and "=" in arg:
            name, value = arg[2:].split("=", 1)
            given[name] = value
    settings = {}
    for name, (column, kind) in _NUMBERS.items():
        try:
            settings[column] = kind(given[name])
        except (KeyError, ValueError):
            settings[column] = DEFAULTS[column]
    if "baseDate" not in given:
        raise ValueError("--baseDate=YYYY-MM-DD is required")
    settings["base_date"] = dt.date.fromisoformat(given["baseDate"])
    return settings, given.get("outputBasePath", "generated-data")


def main(argv: list[str] | None = None) -> None:
    settings, output = parse_arguments(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName("orderlens-generate").getOrCreate()
    try:
        row = (
            1, settings["orders_count"], settings["user_count"], settings["alert_rate"], settings["seed"],
            settings["base_date"], settings["days_span"], settings["chunk_size"],
        )
        orders, alerts, _ = write_generated_history(spark, spark.createDataFrame([row], SETTINGS_SCHEMA), output)
        print(f"Orders written: {orders}")
        print(f"Alerts written: {alerts}")
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
