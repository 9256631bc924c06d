"""Join documents whose sets of five-word shingles are similar, and group them.

Documents are sorted into tiles, and only documents that share a tile are compared. A tile belongs
to a band of set sizes and to one of the parts into which the shingles are dealt by their hashes;
it holds the documents that have the very same shingles in that part. Two documents with a Jaccard
similarity of 0.8 differ in so few shingles that many of the 40 parts hold none of the
differences, on average 19 or more.

Passages that many documents have in common may fill a part of their own, and so a tile. As linked
documents share many tiles, each document leaves the few most crowded ones that it can do without:
up to :data:`SPARE_TILES`, and for small sets as many as certainly leave a common one. A link is lost if
it shares no other tile. At the very limit of similarity, the chance of that is about one in two million.

Inside a tile, the number of bits in which two hashed bitmaps differ is a lower bound of the number
of shingles in which the sets differ. Pairs that may still be similar get their sorted shingle
arrays intersected exactly. As the result is groups, pairs that are already connected are left out:
first each document is compared with one member of the first group in each of its tiles,
again and again while many groups merge, and then every pair of documents that remains between groups.
For these, each tile gathers the sets that may be similar to another one there, and returns only the links
that its groups need to be joined. Crowded tiles are compared in blocks by many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.llm.shingles import mix, shingle_sets
from linework.operators.components import connected_components, stored

PARTS = 40
#: Shingles in a part of the largest set of a band.
PART_SHINGLES = 3
#: Up to so many ids are sent to all executors to pick their texts; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000
BITMAP_WORDS = 16
SIMILAR_PERCENT = 80
#: Crowded tiles that a document leaves; similar ones share about 19 of 40.
SPARE_TILES = 4
#: Nodes of a crowded tile that are compared with as many others at once.
BLOCK_NODES = 16_384
#: Sets of a crowded tile that are compared with as many others at once, and their finer bitmaps.
BLOCK_BYTES = 32 << 20
FINE_BITMAP_WORDS = 128
#: Rounds end when one finds no more than a link for so many places of nodes in tiles.
FEW_LINKS = 1_000
#: Comparisons of bitmaps in one task, and the most tasks.
TASK_COMPARISONS, MOST_TASKS = 20_000_000, 50_000
#: Comparisons that take as long as it takes to begin with a cell.
CELL_COMPARISONS = 20_000
_PROFILE = "doc_id long, text_key long, n long, node long, bits array<long>, tiles array<array<long>>"


def _tiles(hashes: np.ndarray, bounds: np.ndarray, sizes: np.ndarray, band: np.ndarray) -> list[np.ndarray]:
    """The tiles of each set in its given band (-1: none)."""
    parts = np.maximum(PARTS, (2 << np.maximum(band, 0)) // PART_SHINGLES).astype(np.uint64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    part = (hashes >> np.uint64(8)) % parts[owner]
    use = (part < PARTS) & (band[owner] >= 0)
    cell = owner[use] * PARTS + part[use].astype(np.int64)
    sums = np.zeros(len(sizes) * PARTS, np.uint64)
    np.add.at(sums, cell, mix(hashes[use]))
    filled = np.zeros(len(sums), bool)
    filled[cell] = True
    name = np.repeat(band.astype(np.uint64), PARTS) * np.uint64(PARTS) + np.tile(np.arange(PARTS, dtype=np.uint64), len(sizes))
    keys = mix(sums ^ mix(name + np.uint64(1))).view(np.int64)
    return [keys[i * PARTS:(i + 1) * PARTS][filled[i * PARTS:(i + 1) * PARTS]] for i in range(len(sizes))]


def _nodes(hashes: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A hash of each whole set, so that equal sets are one node."""
    return pa.array([int.from_bytes(hashlib.blake2b(hashes[a:b].tobytes(), digest_size=8).digest(), "little", signed=True)
                     for a, b in zip(bounds[:-1], bounds[1:])], pa.int64())


def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each ``doc_id, text_key, text``: set size, a hash of the whole set, its bitmap, and its tiles by band."""
    for batch in batches:
        at = 0
        for hashes, bounds in shingle_sets(batch.column(2)):
            with np.errstate(over="ignore"):
                sizes = np.diff(bounds)
                band = np.frexp(np.maximum(sizes, 1))[1] - 1
                # A set close to the next band's sizes may be similar to a set there.
                above = np.where(10 * sizes >= 8 * (2 << band), band + 1, -1)
                tiles = [[a, b] for a, b in zip(_tiles(hashes, bounds, sizes, np.where(sizes > 0, band, -1)),
                                                     _tiles(hashes, bounds, sizes, above))]
                width = 64 * BITMAP_WORDS
                bit = np.repeat(np.arange(len(sizes)), sizes) * width + (hashes >> np.uint64(40)).astype(np.int64) % width
                odd = np.bincount(bit, minlength=len(sizes) * width).astype(np.uint8) & 1
                bits = np.packbits(odd.reshape(-1, width), axis=1, bitorder="little").view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [*(c.slice(at, len(sizes)) for c in batch.columns[:2]), pa.array(sizes, pa.int64()), _nodes(hashes, bounds),
                 pa.array(list(bits), pa.list_(pa.int64())), pa.array(tiles, pa.list_(pa.list_(pa.int64())))],
                ["doc_id", "text_key", "n", "node", "bits", "tiles"])
            at += len(sizes)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``node, shingles`` of each text: the hash of its set and the sorted hashes themselves."""
    for batch in batches:
        for hashes, bounds in shingle_sets(batch.column(0)):
            yield pa.RecordBatch.from_arrays(
                [_nodes(hashes, bounds), pa.array([hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())],
                ["node", "shingles"])


def _intersections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs ``a, b`` whose sorted shingle arrays are similar enough."""
    for batch in batches:
        linked: list[bool] = []
        for x, y in zip(batch.column("x"), batch.column("y")):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            common = len(np.intersect1d(x, y, assume_unique=True))
            linked.append(100 * common >= SIMILAR_PERCENT * (len(x) + len(y) - common))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _may_link(n: Column, m: Column, bits: str, other: str) -> Column:
    """Whether sets of these sizes and bitmaps can be similar enough.

    Every bit in which the bitmaps differ stands for at least one shingle that only one set has.
    """
    differing = sum((F.bit_count(F.col(f"{bits}.b{i}").bitwiseXOR(F.col(f"{other}.b{i}"))) for i in range(BITMAP_WORDS)), F.lit(0))
    common = F.least((n + m - differing) / 2, n, m)
    return 100 * common >= SIMILAR_PERCENT * (n + m - common)


def _needed_tiles(nodes: DataFrame) -> DataFrame:
    """``node, tile``: the tiles in which at least two nodes meet, without those that a node can do without."""
    every = nodes.select("node", "n", F.posexplode("tiles").alias("band", "tiles")).select(
        "node", "n", "band", F.size("tiles").alias("k"), F.explode("tiles").alias("tile"))
    crowds = every.groupBy("tile").agg(F.count("*").alias("crowd")).where("crowd > 1")
    # A quarter of a set's size is the most in which a similar set can differ from it.
    spare = F.greatest(F.col("k") - F.floor(F.col("n") / 4) - 1, F.when(F.col("n") >= 2 * PARTS, SPARE_TILES).otherwise(0))
    ordered = F.sort_array(F.collect_list(F.struct(F.col("crowd"), F.col("tile"))), asc=False)
    kept = (every.join(crowds, "tile").groupBy("node", "band").agg(ordered.alias("tiles"), F.first(spare).alias("spare"))
            .select("node", F.explode(F.slice("tiles", F.col("spare").cast("int") + 1, F.size("tiles"))).alias("t"))
            .select("node", "t.tile"))
    kept = stored(kept, "needed-tiles")
    shared = kept.groupBy("tile").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    return stored(kept.join(shared.select("tile"), "tile"), "shared-tiles")


def _grouped(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, n, group, component_id`` of every row; ``text_key`` is a hash of the text.

    ``group`` tells apart groups whose smallest ids are equal. Rows without words have none.
    """
    given = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    profile = stored(given.mapInArrow(profiles, _PROFILE), "shingle-profiles")
    filled = profile.where("n > 0")
    bits = F.struct(*[F.get("bits", F.lit(i)).alias(f"b{i}") for i in range(BITMAP_WORDS)])
    # A copy with an id is preferred to fetch the text by.
    nodes = stored(filled.groupBy("node").agg(F.min_by(F.struct("doc_id", "n", bits.alias("bits"), "tiles"), F.struct(
        F.col("doc_id").isNull(), "doc_id")).alias("s")).select("node", "s.*"), "shingle-sets")
    cells = _needed_tiles(nodes)

    def sets_of(wanted: DataFrame) -> DataFrame:
        """``node, shingles`` of all wanted nodes."""
        needed = stored(wanted.select("node").distinct().join(nodes, "node").select("doc_id", "node"), "needed-sets")
        ids = needed.select("doc_id").distinct()
        ids = F.broadcast(ids) if needed.count() <= BROADCAST_IDS else ids
        # Texts that share an id, or have none, are told apart by the hash of their set.
        texts = given.join(ids, given.doc_id.eqNullSafe(ids.doc_id), "left_semi").select("text")
        return stored(texts.mapInArrow(_sets, "node long, shingles binary").join(needed.select("node"), "node", "left_semi"), "sets")

    def linked(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The pairs ``a, b`` of nodes that may be similar by their bitmaps, and those that are by their sets."""
        left = nodes.select(F.col("node").alias("a"), "n", "bits")
        right = nodes.select(F.col("node").alias("b"), F.col("n").alias("m"), F.col("bits").alias("other_bits"))
        near = stored(pairs.join(left, "a").join(right, "b").where(
            _may_link(F.col("n"), F.col("m"), "bits", "other_bits")).select("a", "b"), "near-pairs")
        sets = sets_of(near.select(F.explode(F.array("a", "b")).alias("node")))
        return near, stored(near.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
                            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
                            .mapInArrow(_intersections, "a long, b long"), "similar-pairs")

    labels = nodes.select("node", F.col("node").alias("component"))
    links: list[DataFrame] = []
    exhausted = False
    while not exhausted:
        members = cells.join(labels, "node")
        mixed = members.groupBy("tile").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        members = stored(members.join(mixed.select("tile"), "tile"), "open-tiles")
        if members.isEmpty():
            break
        compared, found = linked(_leader_pairs(members))
        n_found = found.count()
        if 10 * n_found <= compared.count() or FEW_LINKS * n_found <= members.count():
            # Most groups that touch are apart for good, so all that remains is compared at once.
            links.append(found)
            near = stored(_near_members(members, nodes), "near-members")
            found = stored(_remaining_links(near, sets_of(near)), "remaining-links")
            exhausted = True
        links.append(found)
        # These labels only save comparisons, so neighbours of neighbours are enough.
        labels = stored(_relabelled(labels, found), "labels")
    groups = connected_components(reduce(DataFrame.unionByName, links)) if links else labels
    grouped = stored(filled.select("doc_id", "text_key", "n", "node").join(groups, "node", "left")
                     .select("doc_id", "text_key", "n", F.coalesce("component", "node").alias("group")), "grouped")
    smallest = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("size")).where("size > 1")
    result = grouped.join(smallest, "group", "left").select(
        "doc_id", "text_key", "n", "group", F.coalesce("component_id", "doc_id").alias("component_id"))
    alone = profile.where("n = 0").select("doc_id", "text_key", "n", F.lit(None).cast("long").alias("group"), F.col("doc_id").alias("component_id"))
    return result.unionByName(alone)


def _leader_pairs(members: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of nodes to compare in one round, from ``members (tile, node, component)``.

    In each tile, one member of the first group stands for it, and the members of all other groups meet only
    that one. A node that meets a group in several tiles is compared once. So there are never more pairs than
    places in tiles, however large a group of similar documents is.
    """
    one = F.struct("component", F.xxhash64("node", "tile").alias("order"), "node")
    leaders = members.groupBy("tile").agg(F.min(one).alias("t")).select(
        "tile", F.col("t.component").alias("other"), F.col("t.node").alias("b"))
    return (members.join(leaders, "tile").where(F.col("component") != F.col("other"))
            .groupBy(F.col("node").alias("a"), "other", "b").count()
            .groupBy("a", "other").agg(F.max(F.struct("count", "b")).alias("best")).select("a", "best.b"))


def _relabelled(labels: DataFrame, pairs: DataFrame) -> DataFrame:
    """``labels (node, component)`` after merging each component into the smallest within two links of it."""
    a, b = (labels.select(F.col("node").alias(c), F.col("component").alias(f"{c}_component")) for c in "ab")
    ends = pairs.join(a, "a").join(b, "b").select(F.explode(F.array(
        F.struct(F.col("a_component").alias("x"), F.col("b_component").alias("y")),
        F.struct(F.col("b_component").alias("x"), F.col("a_component").alias("y")))).alias("e")).select("e.*")
    once = stored(ends.groupBy("x").agg(F.least("x", F.min("y")).alias("y")), "merged-labels")
    twice = once.join(once.select(F.col("x").alias("y"), F.col("y").alias("into")), "y").select(F.col("x").alias("component"), "into")
    return labels.join(twice, "component", "left").select("node", F.coalesce("into", "component").alias("component"))


def _by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """The rows of each cell, from rows in order of their cell, and the places of the two sides to compare.

    Both sides are all rows if the cell has a single block.
    """
    def sides(rows: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        side = rows.column("side").to_numpy()
        x, y = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        return (rows, x, y) if len(x) and len(y) else (rows, *(np.arange(len(side)),) * 2)

    held: list[pa.RecordBatch] = []
    for batch in batches:
        cell = batch.column("cell").to_numpy()
        starts = [0, *(np.flatnonzero(np.diff(cell)) + 1).tolist()] if len(cell) else []
        for start, end in zip(starts, [*starts[1:], len(cell)]):
            if held and held[0].column("cell")[0].as_py() != cell[start]:
                yield sides(pa.Table.from_batches(held))
                held = []
            held.append(batch.slice(start, end - start))  # the next batch may go on with this cell
    if held:
        yield sides(pa.Table.from_batches(held))


def _near(n: np.ndarray | int, m: np.ndarray, differing: np.ndarray) -> np.ndarray:
    """Whether sets of the sizes ``n`` and ``m`` can be similar enough if at least so many shingles differ."""
    twice = np.minimum(n + m - differing, 2 * np.minimum(n, m))  # twice the most they can share
    return 100 * twice >= SIMILAR_PERCENT * (2 * (n + m) - twice)


def _near_in_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``tile, node`` of the nodes in each cell that may be similar to one of another group there."""
    for rows, x, y in _by_cell(batches):
        component, n = (rows.column(c).to_numpy() for c in ("component", "n"))
        bits = [rows.column(f"b{i}").to_numpy().view(np.uint64) for i in range(BITMAP_WORDS)]
        other_bits = [b[y] for b in bits]
        found = np.zeros(len(n), bool)
        step = max(1, 200_000 // len(y))
        for at in range(0, len(x), step):
            part = x[at:at + step]
            differing = np.zeros((len(part), len(y)), np.int64)
            for b, other in zip(bits, other_bits):
                differing += np.bitwise_count(b[part, None] ^ other)
            near = _near(n[part, None], n[y], differing) & (component[part, None] != component[y])
            found[part] |= near.any(axis=1)
            found[y] |= near.any(axis=0)
        yield from rows.select(["tile", "node"]).filter(pa.array(found)).to_batches()


def _links_in_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links ``a, b`` that join all groups in each cell that similar sets connect, one fewer than there are groups."""
    width = 64 * FINE_BITMAP_WORDS
    for rows, x, y in _by_cell(batches):
        node = rows.column("node").to_numpy()
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in rows.column("shingles")]
        n = np.array([len(s) for s in sets])
        bits = np.stack([np.packbits((np.bincount((s >> np.uint64(40)).astype(np.int64) % width, minlength=width) & 1).astype(np.uint8)).view(np.uint64)
                         for s in sets])
        group = np.unique(rows.column("component").to_numpy(), return_inverse=True)[1]
        links: list[tuple[int, int]] = []
        for i in x:
            others = y[group[y] != group[i]]
            differing = np.bitwise_count(bits[i] ^ bits[others]).sum(axis=1, dtype=np.int64)
            for j in others[_near(n[i], n[others], differing)]:
                if group[i] != group[j]:
                    common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if 100 * common >= SIMILAR_PERCENT * (n[i] + n[j] - common):
                        links.append((node[i], node[j]))
                        group[group == group[j]] = group[i]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _cells(members: DataFrame, size: Column, block: int, comparisons: int) -> DataFrame:
    """``members`` with a ``cell`` and ``side``, in tasks of about so many ``comparisons`` and in order of their cell.

    A crowded tile is cut into blocks with a total ``size`` of about ``block``, and every two blocks are
    compared in a cell of their own.
    """
    crowds = stored(members.groupBy("tile").agg(F.count("*").alias("crowd"), F.sum(size).alias("size")), "crowds")
    work = crowds.agg(F.sum(F.col("crowd").cast("double") * F.col("crowd") + CELL_COMPARISONS)).first()[0] or 0
    blocks = F.ceil(F.coalesce("size", F.lit(1)) / block)
    own = F.pmod(F.xxhash64("node"), blocks)
    large = crowds.where(F.col("size") > block).select("tile", "size")
    cells = (members.join(large, "tile", "left").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
             .select(F.xxhash64("tile", F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
                     (F.col("own") > F.col("other")).cast("int").alias("side"), *members.columns))
    tasks = int(min(max(work / comparisons, 1), MOST_TASKS))
    return cells.repartition(tasks, "cell").sortWithinPartitions("cell")


def _near_members(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Those of ``members (tile, node, component)`` that may be similar to one of another group in their tile."""
    facts = members.select("tile", "node", "component").join(nodes.select("node", "n", "bits.*"), "node")
    near = _cells(facts, F.lit(1), BLOCK_NODES, TASK_COMPARISONS).mapInArrow(_near_in_cells, "tile long, node long").distinct()
    return members.select("tile", "node", "component").join(near, ["tile", "node"])


def _remaining_links(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links ``a, b`` that join all groups of ``members (tile, node, component)`` that are similar in a tile.

    Sets are compared where the members of a tile are gathered, and a pair that other links have joined by then is
    left out. So the links are fewer than the members, however many of them are similar.
    """
    facts = members.join(sets, "node")
    return _cells(facts, F.length("shingles") + 8 * FINE_BITMAP_WORDS, BLOCK_BYTES, TASK_COMPARISONS // 20).mapInArrow(_links_in_cells, "a long, b long")


def similar_groups(docs: DataFrame) -> DataFrame:
    """For every row of ``docs (doc_id, text)``: ``doc_id, n_shingles, component_id``.

    ``component_id`` is the smallest id among the documents that can be reached by links, itself
    included; documents link if their shingle sets have a Jaccard similarity of at least 0.8. A text
    without words, or NULL, links with nothing. Documents with the same set always link. Rows that
    repeat an id are taken as separate texts that share the id. A NULL id is never the smallest.
    """
    return _grouped(docs).select("doc_id", F.col("n").alias("n_shingles"), "component_id")


def similar_table(spark: SparkSession, tables: str) -> DataFrame:
    """The group of every row of ``documents``."""
    return similar_groups(spark.read.parquet(f"{tables}/documents.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One row of ``docs`` for each group of similar documents: that with the smallest id.

    If several texts share this id, that with the smallest hash stays. Rows without an id stay, as do
    rows without words. Rows that are equal in id and text stay or go together.
    """
    groups = stored(_grouped(docs).where("doc_id IS NOT NULL AND n > 0"), "near-duplicates")
    row = F.struct(F.col("doc_id").alias("id"), "text_key")
    best = groups.groupBy("group").agg(F.min(row).alias("best"))
    gone = groups.join(best, "group").where(row != F.col("best")).select(row.alias("dropped")).distinct()
    # A join on an expression leaves the columns of docs alone, whatever their names are.
    row = F.struct(docs["doc_id"].cast("long").alias("id"), F.xxhash64(docs["text"]).alias("text_key"))
    return docs.join(gone, row == gone["dropped"], "left_anti")
