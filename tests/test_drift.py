"""Fields and types of raw lines, against a walk through each parsed line."""

import json
from collections import defaultdict

import pytest

from orderlens.operators.drift import line_schema_drift
from orderlens.sources import tables

NAMES = {str: "string", bool: "boolean", int: "number", float: "number", list: "array", dict: "object", type(None): "null"}


def walk(value, field):
    """Every path below ``value`` with its type."""
    inner = [(k if field is None else f"{field}.{k}", v) for k, v in value.items()] if isinstance(value, dict) else []
    inner += [(f"{field}[]", v) for v in value] if isinstance(value, list) else []
    for name, v in inner:
        yield name, NAMES[type(v)]
        yield from walk(v, name)


def expected(lines):
    days = defaultdict(list)
    for path, line in lines:
        try:
            value = json.loads(line)
        except ValueError:
            continue
        events = value if isinstance(value, list) else [value]
        source = "orders" if "/orders" in path else "alerts"
        day = "-".join(part.split("=")[1] for part in path.split("/") if "=" in part)
        if all(isinstance(e, dict) for e in events):
            for event in events:
                for found in set(walk(event, None)):
                    days[source, *found].append(day)
    return {key: (len(found), min(found), max(found)) for key, found in days.items()}


def found(df):
    return {(r.source, r.field, r.type): (r.events, str(r.firstDay), str(r.lastDay)) for r in line_schema_drift(df).collect()}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_drift_of_stored_lines(spark, data_dir, dataset):
    lines = tables.history_lines(spark, f"{data_dir}/{dataset}")
    assert found(lines) == expected(lines.select("path", "line").collect())


def test_nested_and_mixed_values(spark):
    folder = "s3a://shop/orders-bulk/year=2026/month=04/day={:02d}/part-0.json"
    texts = [
        '{"a":{"b":[1,"x",[true,{"c":null}]]},"note":"{[{[ many brackets"}', '[{"a":1.5},{"a":"1.5","A":[]}]', '{"a":{"b":{}}}',
        "{}", "[]", "not json", "", "7", '{"a":1', '{"":{"":1}}', '{"big":123456789012345678901234567890123456789012345}',
        "[" + ",".join('{"many":[[1],[2]]}' for _ in range(500)) + "]",
    ]
    rows = [(folder.format(i + 1), text) for i, text in enumerate(texts)]
    assert found(spark.createDataFrame(rows, "path string, line string")) == expected(rows)
    assert found(spark.createDataFrame([], "path string, line string")) == {}
