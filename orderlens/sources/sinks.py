"""Writers of reports and of day-partitioned JSON Lines histories.

Reports are small (one summary row, top-k tables, one row per reason), so each is
written as one part file.  Histories are large and are never funnelled through one
task: they are written partitioned by day folder, at most ``max_lines`` lines per file.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Lines that one task sorts and writes, so its memory does not depend on the size of the history.
LINES_PER_TASK = 250_000


def write_json_report(df: DataFrame, path: str) -> None:
    """Replace ``path`` with one JSON Lines part file holding ``df``."""
    df.coalesce(1).write.mode("overwrite").json(path)


def write_csv_report(df: DataFrame, path: str) -> None:
    """Replace ``path`` with one CSV part file with a header row (also when empty).

    Spaces around text and microseconds are kept, so the file holds exactly the rows of ``df``.
    """
    writer = df.coalesce(1).write.mode("overwrite").option("header", True)
    writer = writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    writer.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path)


def tasks_for(spark: SparkSession, lines: int) -> int:
    """Tasks for so many lines: one for each core, or more if these would get more than ``LINES_PER_TASK``."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(lines / LINES_PER_TASK))


def spread_by_day(lines: DataFrame, cols: list[str], most: int) -> DataFrame:
    """``cols`` and ``line``, dealt so that a task gets whole runs of about ``most`` lines of a day.

    Lines may repeat: copies go their own ways if they come from different tasks.  Each line is shuffled once.
    """
    per_day = lines.groupBy(*cols).agg(F.ceil(F.count(F.lit(1)) / F.lit(most)).alias("salts"))
    per_day = per_day.select(*[F.col(c).alias(f"_{c}") for c in cols], "salts")
    # One small row per day folder.
    sized = lines.join(F.broadcast(per_day), [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in cols])
    salt = F.pmod(F.xxhash64("line", F.spark_partition_id()), F.col("salts"))
    tasks = tasks_for(lines.sparkSession, lines.count())
    return sized.select(*cols, "line", salt.alias("_salt")).repartition(tasks, *cols, "_salt").select(*cols, "line")


def write_day_partitioned_lines(
    lines: DataFrame,
    root: str,
    max_lines: int,
    salts: int | None = None,
    partition_cols=("year", "month", "day"),
    tasks: int | None = None,
) -> None:
    """Replace ``root`` with text files of the ``line`` column under
    ``year=YYYY/month=MM/day=DD`` folders, at most ``max_lines`` lines per file.

    A large day is spread over several tasks by a hash of its lines, so a task that runs again
    after a lost executor writes the same lines.  Lines without a day folder are kept
    under Spark's name for a null partition.  With ``salts`` unset, each day is spread by its size
    (``spread_by_day``).  A caller whose lines are distinct and
    who knows the sizes passes ``salts`` (and ``tasks`` to fix the partition count).
    """
    cols, most = list(partition_cols), int(max_lines)
    if salts is None:
        salted = spread_by_day(lines, cols, most)
    else:
        keys = [*[F.col(c) for c in cols], F.pmod(F.xxhash64("line"), F.lit(max(int(salts), 1)))]
        salted = lines.repartition(int(tasks), *keys) if tasks else lines.repartition(*keys)
    (
        salted.select(*cols, "line")
        .write.mode("overwrite")
        # Static mode replaces the whole root, so no day folder of an earlier run survives,
        # whatever the session's default.
        .option("partitionOverwriteMode", "static")
        .partitionBy(*cols)
        .option("maxRecordsPerFile", most)
        .text(root)
    )
