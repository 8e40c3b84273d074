"""Token-id files with compact document boundaries.

A token file is a folder of Parquet segments.  A segment holds the token ids of some
consecutive documents as one array of little-endian integers, and where each document ends
as an Elias-Fano sequence, which needs about two bits more than the logarithm of the mean
length for a document instead of a 64-bit table entry.  Document ids ascend from segment to
segment and are stored the same way.
"""

import zlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from orderlens.llm.tokenizing import encoder
from orderlens.llm.words import as_text, text_runs

#: A segment ends with the document that takes it to this many ids.
SEGMENT_IDS = 1 << 20

#: One-bits between two entries of the select directory.
SELECT_STEP = 256

SEGMENT = pa.schema(
    [("shard", pa.int32()), ("part", pa.int32()), ("n_documents", pa.int32()), ("n_unnamed", pa.int32()), ("n_ids", pa.int64()), ("id_bytes", pa.int32()), ("ids", pa.binary())]
    + [(f"{name}_{part}", kind) for name in ("end", "doc") for part, kind in (("first", pa.int64()), ("low_bits", pa.int32()), ("low", pa.binary()), ("high", pa.binary()), ("select", pa.binary()))]
)


@dataclass
class EliasFano:
    """A non-decreasing sequence of integers, split into ``low_bits`` low bits stored as they
    are and high bits stored as gaps in unary.  ``select`` has the position of each
    ``SELECT_STEP``-th one-bit in ``high``, so one value is read without decoding the rest."""

    first: int
    low_bits: int
    low: bytes
    high: bytes
    select: bytes

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        first = int(values[0]) if len(values) else 0
        rest = (values.astype(np.int64) - first).astype(np.uint64)
        bits = max(0, int(int(rest[-1]) // len(rest)).bit_length() - 1) if len(rest) else 0
        low = (rest[:, None] >> np.arange(bits, dtype=np.uint64)) & np.uint64(1)
        ones = (rest >> np.uint64(bits)).astype(np.int64) + np.arange(len(rest))
        high = np.zeros(int(ones[-1]) + 1 if len(rest) else 0, dtype=np.uint8)
        high[ones] = 1
        return cls(first, bits, np.packbits(low.astype(np.uint8)).tobytes(), np.packbits(high).tobytes(), ones[::SELECT_STEP].astype("<u4").tobytes())

    def values(self, n: int) -> np.ndarray:
        """The first ``n`` values, all decoded at once."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, dtype=np.uint8)))[:n]
        low = np.unpackbits(np.frombuffer(self.low, dtype=np.uint8), count=n * self.low_bits).reshape(n, self.low_bits)
        low = low.astype(np.int64) @ (np.int64(1) << np.arange(self.low_bits, dtype=np.int64))
        return self.first + ((ones - np.arange(n)) << self.low_bits) + low

    def __getitem__(self, i: int) -> int:
        """Value ``i``, read from one stretch of the high bits."""
        at = int(np.frombuffer(self.select, dtype="<u4")[i // SELECT_STEP])
        left, byte = i % SELECT_STEP, at // 8
        while True:
            some = np.unpackbits(np.frombuffer(self.high, dtype=np.uint8, offset=byte, count=min(64, len(self.high) - byte)))
            ones = np.flatnonzero(some[at - 8 * byte :]) + at
            if left < len(ones):
                high = int(ones[left]) - i
                break
            left, byte = left - len(ones), byte + 64
            at = 8 * byte
        bit = i * self.low_bits
        some = np.unpackbits(np.frombuffer(self.low, dtype=np.uint8, offset=bit // 8, count=min(9, len(self.low) - bit // 8))) if self.low_bits else np.zeros(0, np.uint8)
        low = sum(int(b) << k for k, b in enumerate(some[bit % 8 : bit % 8 + self.low_bits]))
        return self.first + (high << self.low_bits) + low


def _segment(shard: int, part: int, doc_ids: list, texts: list[bytes], id_bytes: int) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(texts), dtype="<u4")
    named = np.array([d for d in doc_ids if d is not None], dtype=np.int64)
    row = {"shard": shard, "part": part, "n_documents": len(doc_ids), "n_unnamed": len(doc_ids) - len(named), "n_ids": len(ids), "id_bytes": id_bytes, "ids": ids.astype(f"<u{id_bytes}").tobytes()}
    for name, values in (("end", np.cumsum([len(t) // 4 for t in texts])), ("doc", named)):
        row |= {f"{name}_{k}": v for k, v in vars(EliasFano.of(values)).items()}
    return pa.RecordBatch.from_pylist([row], schema=SEGMENT)


def write_token_file(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode the whole ``text`` of every row of ``docs``, append ``end_id`` to each, and write
    the ids to ``path`` in ascending ``doc_id`` order (null ids first).

    A null text counts as empty.  Rows that repeat a ``doc_id`` are all kept, in no set order
    among themselves.  Ids take two bytes if the vocabulary allows it, else four.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard, part, doc_ids, texts, held = TaskContext.get().partitionId(), 0, [], [], 0
        encode = encoder(tokenizer)
        width = 2 if max(encode.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            column, names = as_text(batch.column("text")), batch.column("doc_id").to_pylist()
            for first, last in text_runs(column):
                for name, ids in zip(names[first:last], encode.encode_column(column[first:last])):
                    doc_ids.append(name)
                    texts.append(ids + end)
                    held += len(ids) // 4 + 1
                    if held >= SEGMENT_IDS:
                        yield _segment(shard, part, doc_ids, texts, width)
                        part, doc_ids, texts, held = part + 1, [], [], 0
        if doc_ids:
            yield _segment(shard, part, doc_ids, texts, width)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    written = ordered.mapInArrow(segments, _spark_schema())
    written.write.option("compression", "zstd").parquet(path)


def _spark_schema() -> str:
    kinds = {pa.int32(): "int", pa.int64(): "long", pa.binary(): "binary"}
    return ", ".join(f"{f.name} {kinds[f.type]}" for f in SEGMENT)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document of a token file: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids_crc32`` of its ids as unsigned 32-bit integers."""
    stored = spark.read.parquet(path)
    sizes = stored.select("shard", "part", "n_ids")
    shards = sizes.groupBy("shard").agg(F.sum("n_ids").alias("ids"))
    # One row for each writing task, so this window without partitions stays small.
    shards = shards.select("shard", (F.sum("ids").over(W.orderBy("shard")) - F.col("ids")).alias("shard_start"))
    within = F.sum("n_ids").over(W.partitionBy("shard").orderBy("part")) - F.col("n_ids")
    starts = sizes.select("shard", "part", within.alias("part_start")).join(shards, "shard")
    starts = starts.select("shard", "part", (F.col("shard_start") + F.col("part_start")).alias("segment_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k].as_py() for name in batch.schema.names}
                ends, names = (EliasFano(*(row[f"{x}_{part}"] for part in ("first", "low_bits", "low", "high", "select"))) for x in ("end", "doc"))
                ends = ends.values(row["n_documents"])
                begins = np.concatenate([[0], ends[:-1]])
                ids = memoryview(np.frombuffer(row["ids"], dtype=f"<u{row['id_bytes']}").astype("<u4").tobytes())
                doc_ids = [None] * row["n_unnamed"] + names.values(row["n_documents"] - row["n_unnamed"]).tolist()
                sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(begins.tolist(), ends.tolist())]
                columns = [pa.array(doc_ids, pa.int64()), pa.array(begins), pa.array(ends - begins), pa.array(sums, pa.int64()), pa.array([row["shard"]] * len(sums), pa.int32()), pa.array([row["part"]] * len(sums), pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "place", "n_tokens", "ids_crc32", "shard", "part"])

    found = stored.mapInArrow(documents, "doc_id long, place long, n_tokens long, ids_crc32 long, shard int, part int")
    joined = found.join(starts, ["shard", "part"])
    return joined.select("doc_id", (F.col("segment_start") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def read_document(spark: SparkSession, path: str, doc_id: int) -> np.ndarray | None:
    """The token ids of one document of a token file, or None if it has no such document.

    Only the segment that holds the document is fetched, and in it only single boundaries are looked up.
    """
    named = spark.read.parquet(path).where("n_documents > n_unnamed")
    place = named.where(F.col("doc_first") <= doc_id).agg(F.max(F.struct("doc_first", "shard", "part")).alias("place")).first()["place"]
    if place is None:
        return None
    row = named.where((F.col("shard") == place["shard"]) & (F.col("part") == place["part"])).first()
    ends, names = (EliasFano(*(row[f"{x}_{part}"] for part in ("first", "low_bits", "low", "high", "select"))) for x in ("end", "doc"))
    at = bisect_left(range(row["n_documents"] - row["n_unnamed"]), doc_id, key=names.__getitem__)
    if at == row["n_documents"] - row["n_unnamed"] or names[at] != doc_id:
        return None
    at += row["n_unnamed"]
    return np.frombuffer(row["ids"], dtype=f"<u{row['id_bytes']}")[ends[at - 1] if at else 0 : ends[at]]
