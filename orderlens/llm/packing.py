"""Pack tokenised documents into sequences of a fixed length.

Which pieces share a sequence depends on their lengths only, and there are at most
``capacity`` different lengths.  So the plan is made from one count for each length, however
many documents there are: combinations that fill a sequence exactly are taken first, as often
as the counts allow, then what is left goes where it fits best.  Spark numbers the pieces of
each length and looks their places up in the plan.
"""

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from orderlens.llm.tokenizing import encoder
from orderlens.llm.words import as_text, text_runs
from orderlens.sources.workspace import materialize

#: Pieces that are numbered together in one task.
NUMBERED_TOGETHER = 200_000


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Encode every whole ``text`` (null: empty), append ``end_id``, and cut what is longer than
    ``capacity`` into pieces of that length, the first of which takes the remainder.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer), np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            column, names = as_text(batch.column("text")), batch.column("doc_id").to_pylist()
            rows = []
            for first, last in text_runs(column):
                for name, ids in zip(names[first:last], encode.encode_column(column[first:last])):
                    ids = memoryview(ids + end)
                    n = len(ids) // 4
                    start, stop, piece = 0, n % capacity or capacity, 0
                    while start < n:
                        rows.append((name, piece, start, min(stop, n) - start, zlib.crc32(ids[4 * start : 4 * stop])))
                        start, stop, piece = stop, stop + capacity, piece + 1
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            if rows:
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, "doc_id long, piece int, start long, length long, ids_crc32 long")


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Combinations of lengths and how many sequences each of them fills.

    For the longest length left, the gap beside it is looked up among single lengths, sums of
    two and sums of three; an exact filling is used as often as the counts allow.  Lengths
    without one are filled greedily with the longest that still fits.  Both steps use up a
    length or settle a gap, so their number depends on ``capacity``, not on the documents.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    plan: list[tuple[dict[int, int], int]] = []

    def use(lengths: list[int]) -> None:
        parts = Counter(lengths)
        times = min(int(left[x]) // k for x, k in parts.items())
        for x, k in parts.items():
            left[x] -= k * times
        plan.append((dict(parts), times))

    def filling(longest: int) -> list[int] | None:
        """Up to three lengths that fill the gap beside ``longest``, longest first."""
        gap = capacity - longest
        spare = left.copy()
        spare[longest] -= 1
        if gap == 0:
            return []
        if spare[gap]:
            return [gap]
        there = spare > 0
        for first in np.flatnonzero(there[:gap])[::-1]:
            rest = gap - first
            if rest <= first and there[rest] and (rest != first or spare[first] > 1):
                return [int(first), int(rest)]
        sums = np.convolve(there[: gap + 1], there[: gap + 1])[: gap + 1] > 0.5  # a sum of two exists
        for first in np.flatnonzero(there[:gap] & sums[1 : gap + 1][::-1])[::-1]:
            rest = gap - first
            for second in np.flatnonzero(there[:rest])[::-1]:
                third = rest - second
                if there[third] and min(spare[x] - k for x, k in Counter((int(first), int(second), int(third))).items()) >= 0:
                    return [int(first), int(second), int(third)]
        return None

    for longest in range(capacity, 0, -1):
        while left[longest]:
            found = filling(longest)
            if found is None:  # the longest that fits, again and again
                found, gap = [], capacity - longest
                spare = left.copy()
                spare[longest] -= 1
                while gap and len(fits := np.flatnonzero(spare[: gap + 1])):
                    found.append(int(fits[-1]))
                    spare[fits[-1]] -= 1
                    gap -= int(fits[-1])
            use([longest, *found])
    return plan


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``doc_id``, ``piece`` and a
    ``length`` from 1 to ``capacity``.  Sequences have no gaps before or between pieces."""
    spark = pieces.sparkSession
    pieces = materialize(pieces)
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots, sequence, used = [], 0, Counter()
    for parts, times in plan_sequences(counts, capacity):
        offset = 0
        for length, together in parts.items():
            slots.append((length, used[length], used[length] + together * times, together, sequence, offset))
            used[length] += together * times
            offset += length * together
        sequence += times
    slots = spark.createDataFrame(slots, "length long, first_rank long, last_rank long, together long, first_sequence long, first_offset long")

    groups = max(1, -(-sum(counts.values()) // NUMBERED_TOGETHER))
    numbered = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    sizes = numbered.groupBy("length", "bucket").agg(F.count("*").alias("n"))
    before = F.sum("n").over(W.partitionBy("length").orderBy("bucket")) - F.col("n")
    within = F.row_number().over(W.partitionBy("length", "bucket").orderBy("doc_id", "piece")) - 1
    ranked = numbered.withColumn("place", within).join(sizes.select("length", "bucket", before.alias("before")), ["length", "bucket"])
    ranked = ranked.withColumn("rank", F.col("before") + F.col("place"))
    # The plan has a few thousand rows at most, whatever the number of documents.
    at = (ranked["length"] == slots["length"]) & (ranked["rank"] >= slots["first_rank"]) & (ranked["rank"] < slots["last_rank"])
    placed = ranked.join(F.broadcast(slots), at).drop(slots["length"])
    turn = F.col("rank") - F.col("first_rank")
    placed = placed.withColumn("sequence_id", F.col("first_sequence") + F.floor(turn / F.col("together")))
    placed = placed.withColumn("offset", F.col("first_offset") + F.pmod(turn, F.col("together")) * F.col("length"))
    return placed.select(*pieces.columns, "sequence_id", "offset")
