"""Shuffles of very many fingerprints.

A row for each fingerprint would cost several times its eight bytes.  Tasks therefore send each
bucket one row that holds whole arrays.  ``gather`` brings the rows of a bucket together,
and ``beside`` brings what was found about documents back to their texts.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.words import mix

#: Entries that one bucket is to hold, which bounds what a task has in memory.
BUCKET_ENTRIES = 1 << 20

#: Buckets that a task deals to at once; more of them are reached in further rounds.
MOST_BUCKETS = 4096

Columns = dict[str, np.ndarray]


def bucket_count(entries: int) -> int:
    return max(1, -(-entries // BUCKET_ENTRIES))


def share(keys: np.ndarray, parts: int) -> np.ndarray:
    """The part of each 64-bit key, out of ``parts`` of equal size."""
    return ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def maybe_among(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The places of ``keys`` that are in ``wanted``, and of a few others.

    One look at a table of their first 24 bits is far cheaper than a search.
    """
    table = np.zeros(1 << 24, bool)
    table[wanted >> np.uint64(40)] = True
    return np.flatnonzero(table[keys >> np.uint64(40)])


def _stored(name: str, column: np.ndarray) -> bytes:
    """A column in as few bytes as its numbers need; names as steps, which are small where documents are in order."""
    if name == "key":
        return column.tobytes()
    column = np.diff(column, prepend=np.int64(0)) if name == "name" else column
    low, high = int(column.min(initial=0)), int(column.max(initial=0))
    width = next((w for w in (1, 2, 4) if -(1 << 8 * w - 1) <= low and high < 1 << 8 * w - 1), 8)
    return bytes([width]) + column.astype(f"<i{width}").tobytes()


def _loaded(name: str, data: bytes) -> np.ndarray:
    if name == "key":
        return np.frombuffer(data, "<u8")
    column = np.frombuffer(data, f"<i{data[0]}", offset=1)
    return np.cumsum(column, dtype=np.int64) if name == "name" else column.astype(np.int64)


def packed(buckets: np.ndarray, columns: Columns) -> pa.RecordBatch:
    """One row for each bucket, with its entries in the order given.

    ``key`` is unsigned, other columns are signed; ``name`` takes least space if equal names stand together.
    """
    least = buckets.min(initial=0)
    if buckets.max(initial=0) - least < 1 << 16:  # numpy sorts small numbers much faster
        order = np.argsort((buckets - least).astype(np.uint16), kind="stable")
    else:
        order = np.argsort(buckets, kind="stable")
    names, starts = np.unique(buckets[order], return_index=True)
    ends = [*starts[1:].tolist(), len(order)]
    arrays = [pa.array(names, pa.int64())]
    for name, column in columns.items():
        column = column[order]
        arrays.append(pa.array([_stored(name, column[a:b]) for a, b in zip(starts.tolist(), ends)], pa.binary()))
    return pa.RecordBatch.from_arrays(arrays, names=["bucket", *columns])


def schema(names: tuple[str, ...]) -> str:
    return ", ".join(["bucket long", *[f"{name} binary" for name in names]])


def _joined(held: dict[str, list[bytes]]) -> Columns:
    return {name: np.concatenate([_loaded(name, data) for data in parts] or [_loaded("key", b"")]) for name, parts in held.items()}


def unpacked(batches: Iterator[pa.RecordBatch], names: tuple[str, ...]) -> Iterator[tuple[int, Columns]]:
    """The buckets of a task one by one, from rows in bucket order."""
    current, held = None, {name: [] for name in names}
    for batch in batches:
        for k, bucket in enumerate(batch.column("bucket").to_pylist()):
            if bucket != current and current is not None:
                yield current, _joined(held)
                held = {name: [] for name in names}
            current = bucket
            for name in names:
                held[name].append(batch.column(name)[k].as_py())
    if current is not None:
        yield current, _joined(held)


def gather(rows: DataFrame, names: tuple[str, ...], buckets: int) -> DataFrame:
    """Bring equal values of ``key`` together; ``rows`` are dealt to at most ``MOST_BUCKETS`` buckets.

    If ``buckets`` is more than that, each bucket is split by its keys until all are small enough.
    """
    rows, reached = rows.repartition("bucket").sortWithinPartitions("bucket"), MOST_BUCKETS
    while reached < buckets:
        parts = min(MOST_BUCKETS, -(-buckets // reached))

        def split(batches: Iterator[pa.RecordBatch], parts: int = parts, turn: int = reached) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for bucket, columns in unpacked(iter([batch]), names):
                    yield packed(bucket * parts + share(mix(columns["key"] + np.uint64(turn)), parts), columns)

        rows = rows.mapInArrow(split, schema(names)).repartition("bucket").sortWithinPartitions("bucket")
        reached *= parts
    return rows


def named(docs: DataFrame, *others: str) -> DataFrame:
    """``doc_id``, ``text`` and ``others``, with a ``name``: the ``doc_id``, or a hash of the text if there is none."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *others)
    return docs.withColumn("name", F.coalesce("doc_id", F.xxhash64("text")))


def name_keys(names: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Keys that belong to one document only."""
    return mix(keys ^ mix(names.view(np.uint64)))


def beside(docs: DataFrame, found: DataFrame, kept: tuple[str, ...], slots: int, work: Callable, result: str) -> DataFrame:
    """Run ``work(batch of docs, columns found)`` on named documents and what was found about them.

    ``found`` is packed by ``slot_of`` the documents' names.  Both go through one shuffle, in which
    what was found comes first, so that texts stream past it.
    """
    texts = docs.select(F.pmod("name", F.lit(slots)).alias("bucket"), F.lit(1).alias("turn"), *[F.lit(None).cast("binary").alias(f"found_{k}") for k in kept], *docs.columns)
    marks = found.select("bucket", F.lit(0).alias("turn"), *[F.col(k).alias(f"found_{k}") for k in kept], *[F.lit(None).cast(f.dataType).alias(f.name) for f in docs.schema])
    both = texts.union(marks).repartition("bucket").sortWithinPartitions("bucket", "turn")

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, columns = None, {k: [] for k in kept}, None
        for batch in batches:
            buckets, turns = (batch.column(n).to_numpy() for n in ("bucket", "turn"))
            cuts = np.flatnonzero((np.diff(buckets) != 0) | (np.diff(turns) != 0)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(buckets)]):
                if buckets[a] != current:
                    current, held, columns = buckets[a], {k: [] for k in kept}, None
                part = batch.slice(a, b - a)
                if turns[a] == 0:
                    for k in kept:
                        held[k] += part.column(f"found_{k}").to_pylist()
                    continue
                if columns is None:
                    columns = _joined(held)
                    order = np.argsort(columns["key"])
                    columns = {k: v[order] for k, v in columns.items()}
                yield from work(part, columns)

    return both.mapInArrow(tasks, result)


def slot_of(names: np.ndarray, slots: int) -> np.ndarray:
    """The bucket in which ``beside`` has the documents of these names."""
    return np.mod(names, slots)
