"""Decoding and encoding of stored time arrays, with ANSI mode on and off."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens.functions.timestamps import decode_time_parts, encode_time_parts, is_undecodable

CASES = [
    ([2026, 4, 24, 10, 15, 30, 123456789], dt.datetime(2026, 4, 24, 10, 15, 30, 123457)),
    ([2026, 4, 24, 10, 15, 30], dt.datetime(2026, 4, 24, 10, 15, 30)),
    ([2026, 4, 24, 10, 15, 30, None], dt.datetime(2026, 4, 24, 10, 15, 30)),
    ([2026, 4, 24, 10, 15, 30, 500, 9], dt.datetime(2026, 4, 24, 10, 15, 30, 1)),
    ([2026, 4, 24, 23, 59, 59, 999999600], dt.datetime(2026, 4, 25, 0, 0, 0)),
    ([2026, 4, 24, 10, 15, 60, 0], dt.datetime(2026, 4, 24, 10, 16, 0)),
    ([2026, 4, 24, 10, 15, 60, 5000], None),
    ([2026, 4, 24, 10, 15], None),
    ([2026, 2, 30, 10, 15, 30, 0], None),
    ([2026, 4, 24, 24, 0, 0, 0], None),
    ([2026, None, 24, 10, 15, 30, 0], None),
    (None, None),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_decode_cases(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(i, c) for i, (c, _) in enumerate(CASES)], "i int, parts array<int>")
        got = {r.i: r.ts for r in df.select("i", decode_time_parts(F.col("parts")).alias("ts")).collect()}
        assert [got[i] for i in range(len(CASES))] == [want for _, want in CASES]
        bad = {r.i: r.bad for r in df.select("i", is_undecodable(F.col("parts")).alias("bad")).collect()}
        assert [bad[i] for i in range(len(CASES))] == [c is not None and w is None for c, w in CASES]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_encode_round_trip(spark):
    times = [dt.datetime(2026, 4, 24, 10, 15, 30, 123457), dt.datetime(1999, 12, 31, 23, 59, 59, 999999),
             dt.datetime(2026, 1, 1)]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp")
    out = df.select("ts", encode_time_parts(F.col("ts")).alias("parts")).select(
        "ts", "parts", decode_time_parts(F.col("parts")).alias("back")
    ).collect()
    assert [list(r.parts) for r in out][0] == [2026, 4, 24, 10, 15, 30, 123457000]
    assert all(r.ts == r.back for r in out)
