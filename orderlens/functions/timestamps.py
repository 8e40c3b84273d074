"""Time-array codec and UTC calendar keys.

Stored events carry times as ``[year, month, day, hour, minute, second, nanos]`` in UTC
wall-clock time.  Decoding keeps to built-in expressions so that it runs inside
whole-stage code generation:

* a null array, fewer than six parts or a null among the first six parts gives null;
* missing or null nanos count as 0 and parts after the seventh are ignored;
* ``second + nanos / 10**9`` is rounded to the microsecond, halves up, and may carry
  into the next minute, hour or day;
* impossible dates or times (30 February, hour 24, second 60 with a fraction) give null.

All calendar keys are computed from epoch microseconds, so they do not depend on the
session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _part(parts: Column, index: int) -> Column:
    return F.try_element_at(parts, F.lit(index))


def decode_time_parts(parts: Column) -> Column:
    """Decode a stored time array into a ``timestamp`` (null when it names no real time).

    The date, hour and minute are validated by ``try_make_timestamp`` at second zero;
    the seconds and nanos become whole microseconds within the minute (rounded half up in
    exact integer arithmetic), which must lie in [0, 60 s], 60 s itself carrying into the
    next minute.
    """
    total_nanos = _part(parts, 6).cast("long") * 1_000_000_000 + F.coalesce(_part(parts, 7).cast("long"), F.lit(0))
    shifted = total_nanos + 500
    # floor(shifted / 1000) without floating point: subtract the non-negative remainder.
    micros = ((shifted - F.pmod(shifted, F.lit(1000))) / 1000).cast("long")
    minute = F.try_make_timestamp(
        _part(parts, 1), _part(parts, 2), _part(parts, 3), _part(parts, 4), _part(parts, 5), F.lit(0), F.lit("UTC"),
    )
    usable = parts.isNotNull() & (F.size(parts) >= 6) & micros.between(0, 60 * MICROS_PER_SECOND)
    return F.when(usable, F.timestamp_micros(F.unix_micros(minute) + micros)).otherwise(
        F.lit(None).cast("timestamp")
    )


def is_undecodable(parts: Column) -> Column:
    """True for a present time array that decodes to null."""
    return parts.isNotNull() & decode_time_parts(parts).isNull()


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The timestamp truncated to its whole UTC hour."""
    hours = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR))
    return F.timestamp_micros(hours * F.lit(MICROS_PER_HOUR))


def folder_date(year: Column, month: Column, day: Column) -> Column:
    """Date named by a ``year=/month=/day=`` day folder (null if it is no real date)."""
    return utc_date(F.try_make_timestamp(year, month, day, F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")))


def encode_time_parts(ts: Column) -> Column:
    """Encode a timestamp as the stored seven-part array; nanos are microseconds * 1000."""
    micros = F.unix_micros(ts)
    date = F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))
    of_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    return F.when(
        ts.isNotNull(),
        F.array(
            F.year(date),
            F.month(date),
            F.dayofmonth(date),
            (of_day / MICROS_PER_HOUR).cast("int"),
            (F.pmod(of_day, F.lit(MICROS_PER_HOUR)) / (60 * MICROS_PER_SECOND)).cast("int"),
            (F.pmod(of_day, F.lit(60 * MICROS_PER_SECOND)) / MICROS_PER_SECOND).cast("int"),
            (F.pmod(of_day, F.lit(MICROS_PER_SECOND)) * 1000).cast("int"),
        ),
    )


def day_folder_keys(ts: Column) -> list[Column]:
    """Four-digit year and zero-padded month and day strings of a UTC timestamp."""
    date = utc_date(ts)
    return [
        F.lpad(F.year(date).cast("string"), 4, "0").alias("year"),
        F.lpad(F.month(date).cast("string"), 2, "0").alias("month"),
        F.lpad(F.dayofmonth(date).cast("string"), 2, "0").alias("day"),
    ]


def decode_time_parts_sql(parts: str) -> str:
    """The same decoding as a DuckDB SQL expression, for checking results."""
    micros = f"floor(({parts}[6]::BIGINT * 1000000000 + coalesce({parts}[7], 0)::BIGINT + 500) / 1000)::BIGINT"
    first_six_null = " OR ".join(f"{parts}[{i}] IS NULL" for i in range(1, 7))
    valid_date = f"try_cast(printf('%04d-%02d-%02d', {parts}[1], {parts}[2], {parts}[3]) AS DATE)"
    return (
        f"(CASE WHEN {parts} IS NULL OR len({parts}) < 6 OR {first_six_null} THEN NULL "
        f"WHEN {parts}[1] NOT BETWEEN 1 AND 9999 OR {parts}[4] NOT BETWEEN 0 AND 23 "
        f"OR {parts}[5] NOT BETWEEN 0 AND 59 OR {micros} NOT BETWEEN 0 AND 60000000 "
        f"OR {valid_date} IS NULL THEN NULL "
        f"ELSE {valid_date}::TIMESTAMP + to_microseconds(({parts}[4]::BIGINT * 3600 + {parts}[5]::BIGINT * 60) "
        f"* 1000000 + {micros}) END)"
    )
