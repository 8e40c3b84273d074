"""Which fields and JSON types raw history lines hold, and since when.

The histories are read with declared schemas, so a field that a producer renames or stores as another
type silently turns null.  This report shows such a change, with the day folders where it begins and ends.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.sources.lines import folder_part, history_root, holds_events


def _json_type(value: Column) -> Column:
    """The JSON type of a variant."""
    names = {"VOID": "null", "STRING": "string", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array"}
    known = F.create_map(*[F.lit(text) for pair in names.items() for text in pair])
    shape = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    return F.coalesce(F.try_element_at(known, F.regexp_extract(shape, "^[A-Z]+", 0)), F.lit("number"))


def _node(field: Column, value: Column) -> Column:
    return F.struct(field.alias("field"), _json_type(value).alias("type"), value.alias("value"))


def _children(node: Column) -> Column:
    """The values directly inside an object or array, with their paths."""
    entries = F.map_entries(F.try_variant_get(node["value"], "$", "map<string,variant>"))
    elements = F.try_variant_get(node["value"], "$", "array<variant>")
    return F.coalesce(
        F.transform(entries, lambda entry: _node(F.concat_ws(".", node["field"], entry["key"]), entry["value"])),
        F.transform(elements, lambda element: _node(F.concat(node["field"], F.lit("[]")), element)),
    )


def event_fields(event: Column) -> Column:
    """Each path of a variant object with each JSON type found there, once.

    Keys are joined by dots and ``[]`` stands for the elements of an array.  One step of the fold
    descends one level; an event has at most as many levels as opening brackets.
    """
    levels = F.length(F.regexp_replace(F.to_json(event), r"[^\[{]", ""))
    named = "array<struct<field:string,type:string>>"
    start = F.struct(
        F.array().cast(named).alias("found"), F.array(_node(F.lit(None).cast("string"), event)).alias("open")
    )

    def descend(state: Column, _: Column) -> Column:
        inner = F.flatten(F.transform(state["open"], _children))
        return F.struct(inner.alias("inner"), state["found"].alias("found"))

    def collect(state: Column) -> Column:
        found = F.transform(state["inner"], lambda n: F.struct(n["field"].alias("field"), n["type"].alias("type")))
        return F.struct(
            F.array_union(state["found"], found).alias("found"),
            F.filter(state["inner"], lambda n: n["type"].isin("object", "array")).alias("open"),
        )

    def step(state: Column, level: Column) -> Column:
        # The array of one element computes the inner values once for both of their uses.
        below = F.transform(F.array(descend(state, level)), collect)[0]
        return F.when(F.size(state["open"]) == 0, state).otherwise(below)

    return F.aggregate(F.sequence(F.lit(1), levels), start, step, lambda state: state["found"])


def line_schema_drift(lines: DataFrame) -> DataFrame:
    """Per history, field and JSON type: the events with such a value, and the first and last day folder
    that holds one.

    Every object that a line holds, alone or in an array, is an event; other lines add nothing.
    """
    path, value = F.col("path"), F.try_parse_json("line")
    day = F.try_to_date(F.concat_ws("-", *[folder_part(path, part) for part in ("year", "month", "day")]), "y-M-d")
    read = lines.where(history_root(path).isNotNull() & holds_events(F.col("line")))
    events = read.select(
        history_root(path).alias("source"), day.alias("folder"),
        F.explode(F.coalesce(F.try_variant_get(value, "$", "array<variant>"), F.array(value))).alias("event"),
    ).where(F.schema_of_variant("event").startswith("OBJECT"))
    found = events.select("source", "folder", F.explode(event_fields(F.col("event"))).alias("found"))
    return found.groupBy("source", "found.field", "found.type").agg(
        F.count(F.lit(1)).alias("events"), F.min("folder").alias("firstDay"), F.max("folder").alias("lastDay")
    )
