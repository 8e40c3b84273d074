"""Comparison of two copies of a history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOLDER = ["year", "month", "day"]


def history_differences(original: DataFrame, copy: DataFrame) -> DataFrame:
    """Each distinct row that two histories with the same columns hold a different number of times, with both numbers.

    The hashes of a day folder's rows, added for one history and subtracted for the other, cancel out if the folder is the
    same in both, whatever the order of its rows.  Only rows of the other folders are shuffled and compared.
    """
    columns = original.columns
    both = original.withColumn("sign", F.lit(1)).union(copy.select(columns).withColumn("sign", F.lit(-1)))
    # Hashes skip nulls, so each column is hashed together with whether it is null.
    values = [x for c in columns for x in (F.col(c), F.col(c).isNull())]
    hashes = [F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)") for seed in (1, 2)]
    left_over = [F.sum(h * F.col("sign")).alias(f"sum{k}") for k, h in enumerate(hashes)]
    folders = both.groupBy(*[F.col(c).alias(f"folder_{c}") for c in FOLDER]).agg(F.sum("sign").alias("rows"), *left_over)
    folders = folders.where("rows <> 0 OR sum0 <> 0 OR sum1 <> 0")
    suspects = both.join(folders, [F.col(c).eqNullSafe(F.col(f"folder_{c}")) for c in FOLDER], "left_semi")
    counts = [F.count_if(F.col("sign") == sign).alias(name) for sign, name in ((1, "originalRows"), (-1, "copyRows"))]
    return suspects.groupBy(*columns).agg(*counts).where("originalRows <> copyRows")
