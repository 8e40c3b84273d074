"""Chats as training text, with attachments as placeholders and a loss mask.

A turn becomes ``<|turn|>role<|says|>content<|end|>``.  Its content is a list of typed parts; a
visitor writes text parts out and puts a placeholder for each image, audio or document part, in
order.  Control strings inside texts are escaped, so that text cannot pose as markup, and
come back unchanged when the output is read.
"""

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"

#: Tokens that an attachment takes for each of its units: image tiles, seconds, pages.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 512}

PARTS = "array<struct<kind: string, text: string, reference: string, units: int>>"
FORMATTED = "conv_id long, turn long, formatted string, mask_start int, mask_end int, attachments array<struct<kind: string, reference: string, place: int, tokens: int>>, attachment_tokens int"


def escape(text: str) -> str:
    """Put a backslash into everything that looks like the start of a control string."""
    return re.sub(r"<(\\*\|)", r"<\\\1", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return re.sub(r"<\\(\\*\|)", r"<\1", text)


class PartVisitor:
    """Flattens the parts of one turn; visits them in order."""

    def __init__(self, place: int):
        self.written: list[str] = []
        self.place = place
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['kind'] or 'text'}")(part)

    def write(self, text: str) -> None:
        self.written.append(text)
        self.place += len(text)

    def visit_text(self, part: dict) -> None:
        self.write(escape(part["text"] or ""))

    def attach(self, part: dict) -> None:
        tokens = UNIT_TOKENS[part["kind"]] * max(1, part["units"] or 1)
        self.attachments.append({"kind": part["kind"], "reference": part["reference"], "place": self.place, "tokens": tokens})
        self.write(f"<|{part['kind']}|>")

    visit_image = visit_audio = visit_document = attach


def text_part(text: Column) -> Column:
    """The parts of a turn that is only text."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("reference"), F.lit(None).cast("int").alias("units"))).cast(PARTS)


def format_turns(turns: DataFrame) -> DataFrame:
    """Format every row of ``turns`` (``conv_id``, ``turn``, ``role``, ``parts``).

    ``formatted`` of all rows of a chat in order of ``turn``, then ``formatted``, is its training text.
    ``mask_start`` to ``mask_end`` are the characters of the row that count for the loss: what an assistant says,
    nothing of others.  ``attachments`` lists kind, reference, place in ``formatted`` and tokens.
    Null texts and roles count as empty, null parts as none; a part of an unknown kind is an error.
    """

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                head = TURN + escape(row["role"] or "") + SAYS
                visitor = PartVisitor(len(head))
                for part in row["parts"] or []:
                    visitor.visit(part)
                start = len(head) if row["role"] == "assistant" else visitor.place
                rows.append({"conv_id": row["conv_id"], "turn": row["turn"], "formatted": head + "".join(visitor.written) + END, "mask_start": start, "mask_end": visitor.place, "attachments": visitor.attachments, "attachment_tokens": sum(a["tokens"] for a in visitor.attachments)})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    kind = pa.struct([("kind", pa.string()), ("reference", pa.string()), ("place", pa.int32()), ("tokens", pa.int32())])
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("formatted", pa.string()), ("mask_start", pa.int32()), ("mask_end", pa.int32()), ("attachments", pa.list_(kind)), ("attachment_tokens", pa.int32())])
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "parts").mapInArrow(formatted, FORMATTED)


def read_chats(spark: SparkSession, path: str) -> DataFrame:
    """What the formatted chats in ``path`` hold, one row for each chat.

    ``n_turns``; ``turns_sha256`` of role, line feed, text and line feed of each turn;
    ``loss_chars`` and ``loss_sha256`` of the unescaped text under the loss mask; ``formatted_chars``.
    Rows of a chat pass one by one, so a chat of any length takes little memory.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def ended() -> dict:
            return {"conv_id": chat, "n_turns": n, "turns_sha256": said.hexdigest(), "loss_chars": loss_chars, "loss_sha256": loss.hexdigest(), "formatted_chars": chars}

        begun, chat, found = False, None, []
        for batch in batches:
            for conv_id, text, first, last in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "mask_start", "mask_end"))):
                if not begun or conv_id != chat:
                    if begun:
                        found.append(ended())
                    begun, chat, n, loss_chars, chars = True, conv_id, 0, 0, 0
                    said, loss = hashlib.sha256(), hashlib.sha256()
                role, content = text.removeprefix(TURN).removesuffix(END).split(SAYS, 1)
                said.update(f"{unescape(role)}\n{unescape(content)}\n".encode())
                learnt = unescape(text[first:last])
                loss.update(learnt.encode())
                n, loss_chars, chars = n + 1, loss_chars + len(learnt), chars + len(text)
            if found:
                yield pa.RecordBatch.from_pylist(found, schema=schema)
                found = []
        if begun:
            yield pa.RecordBatch.from_pylist([ended()], schema=schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    rows = spark.read.parquet(path).select("conv_id", "turn", "formatted", "mask_start", "mask_end")
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return rows.mapInArrow(digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def format_chats(chats: DataFrame, path: str) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``, write them to ``path``, and read back
    what :func:`read_chats` tells of each chat."""
    format_turns(chats.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts"))).write.parquet(path)
    return read_chats(chats.sparkSession, path)
