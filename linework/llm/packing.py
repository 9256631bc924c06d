"""Pack tokenized documents into training sequences of fixed length with little padding.

Each partition is packed in one pass and bounded space. A fixed number of windows is open; the
rest of a document goes to the window where it fits best. If it fits nowhere, the fullest window
is emitted: a small gap in it becomes padding, a larger one is filled with the start of the
document. The windows left open at the end of the partitions are merged with each other.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.llm.tokens import token_encoder, vocabulary_path
from linework.session import fresh_path

SEQUENCE_TOKENS = 2048
OPEN_WINDOWS = 64
#: Tokens of padding that a sequence may get before a document is cut to fill it.
MAX_PADDING = 16
#: Partitions whose open windows are merged by one task.
MERGED_PARTITIONS = 32
END_TOKEN = 1
PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                    ("offset", pa.int64())])
_PIECES_DDL = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
               "offset long")


class Packer:
    """Open windows of one partition; ``add`` returns the windows that a document completes.

    A window is a list of pieces ``(doc_id, start, length, ids, doc_tokens)``.
    """

    def __init__(self, size: int = SEQUENCE_TOKENS, windows: int = OPEN_WINDOWS, padding: int = MAX_PADDING):
        self.size, self.windows, self.padding = size, windows, padding
        self.gaps: list[tuple[int, int]] = []  # (free tokens, key) in order
        self.open: dict[int, list[tuple]] = {}
        self.opened = 0

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[list[tuple]]:
        total, start = len(ids) // 4, 0

        def piece(length: int) -> tuple:
            return doc_id, start, length, ids[4 * start:4 * (start + length)], total

        while total - start >= self.size:
            yield [piece(self.size)]
            start += self.size
        while start < total:
            rest = total - start
            at = bisect.bisect_left(self.gaps, (rest, -1))
            if at < len(self.gaps):
                free, key = self.gaps.pop(at)
                self.open[key].append(piece(rest))
                start = total
                if free == rest:
                    yield self.open.pop(key)
                else:
                    bisect.insort(self.gaps, (free - rest, key))
            elif len(self.gaps) < self.windows:
                self.opened += 1
                self.open[self.opened] = [piece(rest)]
                bisect.insort(self.gaps, (self.size - rest, self.opened))
                start = total
            else:
                free, key = self.gaps.pop(0)
                if free > self.padding:
                    self.open[key].append(piece(free))
                    start += free
                yield self.open.pop(key)


def _rows(sequences: Iterator[tuple[int, list[tuple]]]) -> Iterator[pa.RecordBatch]:
    """Batches of at most about 8 MB with a row for every piece of ``(sequence_id, pieces)``."""
    rows, size = [], 0
    for sequence_id, pieces in sequences:
        offset = 0
        for doc_id, start, length, ids, total in pieces:
            rows.append((doc_id, start, length, ids, total, sequence_id, offset))
            offset += length
        size += 4 * offset
        if size > 8_000_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), PIECES.types)], schema=PIECES)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), PIECES.types)], schema=PIECES)


def merge_windows(pieces: list[tuple], size: int = SEQUENCE_TOKENS) -> Iterator[list[tuple]]:
    """Fill sequences with the pieces one after another, cutting at each end; only the last has a gap."""
    window, free = [], size
    for doc_id, start, length, ids, total in pieces:
        while length:
            taken = min(free, length)
            window.append((doc_id, start, taken, ids[:4 * taken], total))
            start, length, ids, free = start + taken, length - taken, ids[4 * taken:], free - taken
            if not free:
                yield window
                window, free = [], size
    if window:
        yield window


def pack_documents(docs: DataFrame, vocabulary: str, end_token: int = END_TOKEN) -> DataFrame:
    """Every token of ``docs (doc_id, text)``, followed by ``end_token``, in exactly one sequence.

    Returns a row for each piece of a document: ``doc_id``; ``start``, the document's tokens before
    the piece; ``length``; ``ids``, little-endian unsigned 32-bit; ``doc_tokens``, the document's
    tokens with the end token; ``sequence_id``; and ``offset``, the place in the sequence. NULL and
    empty texts are just the end token. A special token's string in a text is that token. Repeated rows are packed as often as they occur. Other columns are ignored.
    """
    spark = docs.sparkSession
    end = end_token.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer, partition = token_encoder(vocabulary, with_special=True), Packer(), TaskContext.get().partitionId()

        def sequences() -> Iterator[tuple[int, list[tuple]]]:
            done = partition << 32
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    for window in packer.add(doc_id, encoder.encode(text.as_py()) + end):
                        yield done, window
                        done += 1
            for window in packer.open.values():  # negative: still open
                yield -1 - partition, window

        yield from _rows(sequences())

    def merge(table: pa.Table) -> pa.Table:
        rows = sorted(zip(*(table.column(c).to_pylist() for c in ("doc_id", "start", "length", "ids", "doc_tokens",
                                                                  "sequence_id"))),
                      key=lambda r: (-r[5], r[0] is None, r[0] or 0, r[1]))
        first = 1 << 62 | (-1 - rows[0][5]) // MERGED_PARTITIONS << 32
        merged = merge_windows([r[:5] for r in rows])
        return pa.Table.from_batches(_rows((first + i, w) for i, w in enumerate(merged)), PIECES)

    path = fresh_path(spark, "packed")
    (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, _PIECES_DDL)
     .write.option("compression", "zstd").parquet(path))
    packed = spark.read.schema(_PIECES_DDL).parquet(path)
    group = F.floor((-1 - F.col("sequence_id")) / MERGED_PARTITIONS)
    merged = packed.where("sequence_id < 0").groupBy(group).applyInArrow(merge, _PIECES_DDL)
    return packed.where("sequence_id >= 0").unionByName(merged)


def packed_table(spark: SparkSession, tables: str) -> DataFrame:
    """The pieces of all ``documents``, with a CRC-32 in place of their ids."""
    pieces = pack_table(spark, spark.read.parquet(f"{tables}/documents.parquet"), tables)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def pack_table(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The pieces of ``docs`` with their token ids."""
    return pack_documents(docs, vocabulary_path())
