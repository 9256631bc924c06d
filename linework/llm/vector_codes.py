"""Compress vectors to short codes: one codebook entry for each of their parts.

Components become small integers, and every vector is cut into equal parts. Each part position has a
codebook, which is improved in rounds: parts are assigned to their nearest entries, and each entry
moves to the mean of its parts.

Parts are first sorted along a Hilbert curve, so that neighbours in the list are neighbours in space,
and cut into flat blocks. A block stores its parts with their smallest and largest components (a box)
and their sum. In a round, the distances from an entry to the nearest and the farthest point of the box
bound the distances to all parts inside. Only entries that may be nearest to some part make the block's
shortlist. If that is one entry, the stored sum is added to it as a whole; otherwise the distances to
the few entries are computed in integers. Tasks sort the vectors they read among themselves, which
needs no shuffle, and all rounds read the stored blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.llm.vectors import matrix, usable_vectors
from linework.operators.components import stored

PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Integer steps in a component's unit.
SCALE = 256
#: Larger components would let a sum of squares run over 64 bits.
LARGEST = 65_536
BLOCK = 64
#: Components that are sorted at once by a task.
SORTED_VALUES = 1 << 21
#: So many labels may be sent to all executors with their sums; more are joined by a shuffle.
BROADCAST_LABELS = 1_000_000
_SHAPES = ["order", "points", "low", "high", "sums"]


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """The order of integer points along a Hilbert curve through their box."""
    axes = (points - points.min(axis=0)).astype(np.uint64)[:, :31]
    dims = axes.shape[1]
    bits = max(int(axes.max()).bit_length(), 1)
    kept = min(bits, 62 // dims)
    x = list((axes >> np.uint64(bits - kept)).T.copy())
    # From the coarsest cell to the finest, turn the axes as the curve turns inside the cell.
    for bit in range(kept - 1, 0, -1):
        inside = np.uint64((1 << bit) - 1)
        for i in range(dims):
            upper = (x[i] >> np.uint64(bit)) & np.uint64(1) == 1
            swap = np.where(upper, np.uint64(0), (x[0] ^ x[i]) & inside)
            x[0] = np.where(upper, x[0] ^ inside, x[0] ^ swap)
            x[i] = x[i] ^ swap
    for i in range(1, dims):
        x[i] = x[i] ^ x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in range(kept - 1, 0, -1):
        flip ^= np.where((x[-1] >> np.uint64(bit)) & np.uint64(1) == 1, np.uint64((1 << bit) - 1), np.uint64(0))
    key = np.zeros_like(x[0])
    for bit in range(kept - 1, -1, -1):
        for axis in x:
            key = key << np.uint64(1) | ((axis ^ flip) >> np.uint64(bit)) & np.uint64(1)
    return np.argsort(key, kind="stable")


def to_integers(vectors: np.ndarray) -> np.ndarray:
    """Components in whole steps, rounded down."""
    if np.abs(vectors).max(initial=0) > LARGEST:
        raise ValueError(f"components beyond {LARGEST} can't be compressed")
    if vectors.shape[1] % PARTS:
        raise ValueError(f"vectors of {vectors.shape[1]} components can't be cut into {PARTS} equal parts")
    return np.floor(vectors.astype(np.float64) * SCALE).astype(np.int64)


def make_blocks(vectors: np.ndarray) -> dict[str, bytes]:
    """The parts of integer ``vectors`` in curve order, with boxes and sums, for every part position."""
    found = {name: [] for name in _SHAPES}
    starts = np.arange(0, len(vectors), BLOCK)
    for part in np.split(vectors, PARTS, axis=1):
        order = hilbert_order(part)
        points = part[order]
        found["order"].append(order.astype(np.int32))
        found["points"].append(points.astype(np.int32))
        found["low"].append(np.minimum.reduceat(points, starts).astype(np.int32))
        found["high"].append(np.maximum.reduceat(points, starts).astype(np.int32))
        found["sums"].append(np.add.reduceat(points, starts))
    return {name: np.concatenate(parts, axis=None).tobytes() for name, parts in found.items()}


def _read_blocks(row: dict, dims: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``order, points, low, high, sums`` of each part position."""
    kinds = (np.int32, np.int32, np.int32, np.int32, np.int64)
    arrays = [np.frombuffer(row[name], kind).reshape(PARTS, -1) for name, kind in zip(_SHAPES, kinds)]
    for order, *shaped in zip(*arrays):
        yield order, *(a.reshape(-1, dims).astype(np.int64) for a in shaped)


def shortlists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """For each box (row), which entries (column) may be nearest to a point inside."""
    below, above = low[:, None] - entries, entries - high[:, None]
    nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
    farthest = (np.maximum(-below, -above) ** 2).sum(axis=2)
    return nearest <= farthest.min(axis=1, keepdims=True)


def _nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first nearest entry of each point, and its squared distance."""
    distances = ((points[:, None] - entries) ** 2).sum(axis=2)
    best = distances.argmin(axis=1)
    return best, distances[np.arange(len(points)), best]


def _totals(rows: list[dict], codebooks: np.ndarray) -> np.ndarray:
    """For each part position and entry, the sum of its parts and, last, their number."""
    parts, entries, dims = codebooks.shape
    totals = np.zeros((parts, entries, dims + 1), np.int64)
    for row in rows:
        for total, book, (_, points, low, high, sums) in zip(totals, codebooks, _read_blocks(row, dims)):
            for i, listed in enumerate(shortlists(low, high, book)):
                inside, listed = points[i * BLOCK:(i + 1) * BLOCK], np.flatnonzero(listed)
                if len(listed) == 1:
                    total[listed[0]] += np.r_[sums[i], len(inside)]
                else:
                    best = listed[_nearest(inside, book[listed])[0]]
                    np.add.at(total, best, np.c_[inside, np.ones(len(inside), np.int64)])
    return totals


def _codes(row: dict, codebooks: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The code of each vector in a stored row, in the order in which they were read, and its error."""
    codes, errors = [], 0
    for book, (order, points, low, high, _) in zip(codebooks, _read_blocks(row, codebooks.shape[2])):
        code, error = np.empty(len(points), np.uint8), np.empty(len(points), np.int64)
        for i, listed in enumerate(shortlists(low, high, book)):
            block, listed = slice(i * BLOCK, (i + 1) * BLOCK), np.flatnonzero(listed)
            best, error[order[block]] = _nearest(points[block], book[listed])
            code[order[block]] = listed[best]
        codes.append(code)
        errors = errors + error
    digits = np.stack(codes, axis=1).tobytes().hex()
    return [digits[i:i + 2 * PARTS] for i in range(0, len(digits), 2 * PARTS)], errors


def compress_vectors(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Codes for the usable rows of ``vectors (vec_id, embedding, label)``, and the codebooks.

    The codes are ``vec_id, label, code, error``: ``code`` has two hex digits for each of the 16 parts,
    the number of its entry, and ``error`` is the squared distance between the integer vector and its
    entries. The codebooks are an array of part positions, entries and components.

    Each codebook starts as the parts of the 64 smallest ids (NULL ids last, repeated ids by vector) and
    is improved in two rounds; an entry without parts stays. With fewer usable vectors there are fewer
    entries, without any there is no code. Vectors that are NULL, empty, or hold NULL or infinite
    components are left out. All others must be equally long, a multiple of 16, with components within
    ±65,536; otherwise an error is raised. Repeated rows stay. Other columns are ignored.
    """
    usable = usable_vectors(vectors.select("vec_id", "embedding", "label"))
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(ENTRIES).select("embedding").collect()
    if not first:
        none = usable.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
        return none.limit(0), np.zeros((PARTS, 0, 0), np.int64)
    start = to_integers(matrix(pa.array([row.embedding for row in first])))
    codebooks = np.stack(np.split(start, PARTS, axis=1))
    dims = codebooks.shape[2]

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[pa.StructArray, np.ndarray]] = []

        def flush() -> pa.RecordBatch:
            rows = pa.concat_arrays([rows for rows, _ in held])
            blocks = make_blocks(np.concatenate([x for _, x in held]))
            held.clear()
            return pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays([0, len(rows)], rows), *(pa.array([blocks[name]], pa.binary()) for name in _SHAPES)],
                ["rows", *_SHAPES])

        for batch in batches:
            step = max(SORTED_VALUES // (PARTS * dims), BLOCK)
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                values = to_integers(matrix(part.column(1)))
                held.append((part.column(0), values))
                if sum(x.size for _, x in held) >= SORTED_VALUES:
                    yield flush()
        if held:
            yield flush()

    kept = usable.select(F.struct("vec_id", "label").alias("row"), "embedding")
    row_type = kept.schema["row"].dataType.simpleString()
    binaries = ", ".join(f"`{name}` binary" for name in _SHAPES)
    blocks = stored(kept.mapInArrow(sort, f"rows array<{row_type}>, {binaries}"), "vector-blocks")

    for _ in range(ROUNDS):
        def add(batches: Iterator[pa.RecordBatch], books: np.ndarray = codebooks) -> Iterator[pa.RecordBatch]:
            total = sum(_totals(batch.to_pylist(), books) for batch in batches)
            if isinstance(total, np.ndarray):
                yield pa.RecordBatch.from_pydict({"slot": np.arange(total.size), "total": total.ravel()})

        totals = np.zeros(codebooks.size // dims * (dims + 1), np.int64)
        sums = blocks.select(*_SHAPES).mapInArrow(add, "slot long, total long").groupBy("slot").agg(F.sum("total").alias("total"))
        for slot, total in sums.collect():  # one row per component of the codebooks
            totals[slot] = total
        totals = totals.reshape(PARTS, -1, dims + 1)
        counts = totals[..., dims:]
        codebooks = np.where(counts > 0, totals[..., :dims] // np.maximum(counts, 1), codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, row in zip(batch.column(0), batch.select(_SHAPES).to_pylist()):
                codes, errors = _codes(row, codebooks)
                yield pa.RecordBatch.from_arrays([rows.values, pa.array(codes, pa.string()), pa.array(errors, pa.int64())],
                                                 ["row", "code", "error"])

    codes = blocks.mapInArrow(encode, f"row {row_type}, code string, error long")
    return codes.select("row.vec_id", "row.label", "code", "error"), codebooks


def vector_code_table(spark: SparkSession, tables: str) -> DataFrame:
    """The codes of all ``embeddings``, with the error of each label and a digest of the codebooks."""
    codes, codebooks = compress_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
    codes = stored(codes, "vector-codes")
    labels = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    labels = F.broadcast(labels) if labels.count() <= BROADCAST_LABELS else labels
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(labels, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
