"""Rounding rules of the reports.

``round_half_up`` rounds a double half up from its shortest decimal form, which is what
Spark's ``round`` does (``14.374999999999998`` gives ``14.37``).  ``exact_mean_2dp``
rounds the exact mean of a money sum, with no intermediate rounding.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(value: Column, scale: int = 2) -> Column:
    return F.round(value.cast("double"), scale)


def percentage(part: Column, whole: Column, empty: float | None = 0.0) -> Column:
    """``(part / whole) * 100`` in double precision, rounded half up to two decimals."""
    ratio = F.try_divide(part.cast("double"), whole.cast("double")) * 100.0
    rounded = F.round(ratio, 2)
    return rounded if empty is None else F.coalesce(rounded, F.lit(empty))


def exact_mean_2dp(total_sum: Column, count: Column) -> Column:
    """Exact mean ``total_sum / count`` of a decimal(?, 2) sum, rounded half up (away from
    zero) to cents and returned as a double; null when ``count`` is 0."""
    return exact_mean(total_sum, count, 2)


def exact_mean(total_sum: Column, count: Column, scale: int) -> Column:
    """The same to ``scale`` places; with six it is what Spark's ``avg`` gives for amounts."""
    cents = (total_sum * 10**scale).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    twice = F.abs(cents) * 2 + n
    # The decimal quotient is rounded to a few places, so floor() may be one off near an
    # integer; two exact integer comparisons settle it.
    guess = F.floor(twice / (n * 2)).cast("decimal(38,0)")
    guess = F.when(guess * n * 2 > twice, guess - 1).otherwise(guess)
    guess = F.when((guess + 1) * n * 2 <= twice, guess + 1).otherwise(guess)
    signed = F.when(cents < 0, -guess).otherwise(guess)
    return F.when(count > 0, (signed / 10**scale).cast("double"))


def exact_mean_sql(total_sum: str, count: str, scale: int = 2) -> str:
    """DuckDB expression: exact mean of a cents-valued sum, half up (away from zero) to
    ``scale`` places, as a double; used by the reference SQL of the reports."""
    cents = f"(({total_sum}) * 100)::HUGEINT"
    factor = 10 ** (scale - 2)
    return (
        f"(CASE WHEN ({count}) > 0 THEN sign({cents}) * ((abs({cents}) * {factor * 2} + ({count})) "
        f"// (2 * ({count}))) / {10 ** scale}.0 END)"
    )
