"""Groups of similar documents where copies are many, ids repeat or are missing, and passages are shared by all."""

import random

from linework.llm import ngram_join
from linework.llm.ngram_join import drop_near_duplicates, similar_groups

SCHEMA = "doc_id long, text string, n int, node string, dropped string, `a.b` string"


def table(spark, rows):
    return spark.createDataFrame([(i, t, 1, "x", "y", "z") for i, t in rows], SCHEMA).repartition(3)


def shingles(text):
    w = (text or "").split()
    return {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()


def plain_components(rows):
    sets, group = [shingles(t) for _, t in rows], list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if group[a] != group[b] and sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    return group


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**9)}"
    return words


def test_many_variants_of_one_text_and_a_common_passage(spark):
    # Made-up texts: variants at all distances of one document, and others that share half their words with all.
    rng = random.Random(11)
    base = [f"w{i}" for i in range(150)]
    passage = [f"p{i}" for i in range(30)]
    texts = [" ".join(edited(rng, base, rng.randrange(12))) for _ in range(250)]
    texts += [" ".join(passage + [f"o{rng.randrange(10**9)}" for _ in range(rng.randrange(5, 60))]) for _ in range(150)]
    rows = list(enumerate(texts, 100))
    want = plain_components(rows)
    smallest = {g: min(i for (i, _), h in zip(rows, want) if h == g) for g in set(want)}
    got = {r.doc_id: r.component_id for r in similar_groups(table(spark, rows)).collect()}
    assert got == {i: smallest[g] for (i, _), g in zip(rows, want)}


ONE, TWO = " ".join(f"a{i}" for i in range(60)), " ".join(f"b{i}" for i in range(60))
NEAR = ONE.replace("a59", "c")
# Two texts share the id 5; a text without an id equals one that has one.
ROWS = [(5, ONE), (5, TWO), (7, NEAR), (None, ONE), (None, TWO), (9, None), (10, ""), (8, TWO.upper()), (3, "other words"), (3, "other words")]


def test_missing_and_repeated_ids(spark):
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in similar_groups(table(spark, ROWS)).collect())
    assert got == sorted([(5, 56, 5), (5, 56, 5), (7, 56, 5), (0, 56, 5), (0, 56, 5), (9, 0, 9), (10, 0, 10), (8, 56, 5), (3, 1, 3), (3, 1, 3)])


def test_one_document_of_each_group_stays(spark):
    docs = table(spark, ROWS)
    kept = drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    got = sorted(((r.doc_id or 0, r.text or "") for r in kept.collect()))
    assert got == sorted([(5, ONE), (5, TWO), (0, ONE), (0, TWO), (9, ""), (10, ""), (3, "other words"), (3, "other words")])


def test_no_documents(spark):
    assert drop_near_duplicates(spark, table(spark, []), "").collect() == []


def test_crowded_tiles_are_compared_in_blocks(spark, monkeypatch):
    # Random bitmaps of sets of 200 around one set; the blocks are small enough for every kind of cell.
    monkeypatch.setattr(ngram_join, "BLOCK_NODES", 16)
    rng = random.Random(4)
    width = 64 * ngram_join.BITMAP_WORDS
    base = rng.getrandbits(width)
    maps = [base ^ sum(1 << bit for bit in rng.sample(range(width), rng.choice([5, 25, 60]))) for _ in range(70)]

    def words(bits):
        return [int.from_bytes(bits.to_bytes(width // 8, "little")[8 * i:8 * i + 8], "little", signed=True) for i in range(width // 64)]

    names = ", ".join(f"b{i}: bigint" for i in range(ngram_join.BITMAP_WORDS))
    nodes = spark.createDataFrame([(i, 200, tuple(words(m))) for i, m in enumerate(maps)], f"node: bigint, n: bigint, bits: struct<{names}>")
    members = spark.createDataFrame([(i, tile, i // 2) for i in range(70) for tile in (7, 8)] + [(1, 9, 0), (2, 9, 1)],
                                    "node long, tile long, component long")
    got = sorted(map(tuple, ngram_join._near_members(members, nodes).select("tile", "node", "component").collect()))

    def near(a, b):  # sets of 200 that share 178 are similar enough, so 44 bits may differ
        return a // 2 != b // 2 and (maps[a] ^ maps[b]).bit_count() <= 44

    tiles = {7: range(70), 8: range(70), 9: (1, 2)}
    want = [(tile, a, a // 2) for tile, group in tiles.items() for a in group if any(near(a, b) for b in group)]
    assert got == want and 0 < len(want) < 140


def test_a_large_group_is_compared_with_few_of_its_members(spark):
    # 60 nodes that meet in 10 tiles, none of them merged yet: in each tile, all but one meet one other node.
    members = spark.createDataFrame([(tile, node, node) for tile in range(10) for node in range(60)], "tile long, node long, component long")
    pairs = sorted(map(tuple, ngram_join._leader_pairs(members).collect()))
    assert pairs == [(node, 0) for node in range(1, 60)]


def test_similar_sets_of_a_tile_give_no_more_links_than_they_need(spark, monkeypatch):
    # 60 sets in two groups of similar ones, and one apart; the blocks are small enough for every kind of cell.
    sets = [range(1000 * (i % 2), 1000 * (i % 2) + 100) for i in range(60)] + [range(5000, 5100)]
    rng = random.Random(5)
    hashes = {k: rng.getrandbits(64) for s in sets for k in s}
    shingles = spark.createDataFrame([(i, b"".join(h.to_bytes(8, "little") for h in sorted([*(hashes[k] for k in s), i << 40])))
                                      for i, s in enumerate(sets)], "node long, shingles binary")
    members = spark.createDataFrame([(7, i, i) for i in range(61)], "tile long, node long, component long")
    links = list(map(tuple, ngram_join._remaining_links(members, shingles).collect()))
    assert len(links) == 58 and all(a % 2 == b % 2 and 60 not in (a, b) for a, b in links)
    monkeypatch.setattr(ngram_join, "BLOCK_BYTES", 30_000)
    links = list(map(tuple, ngram_join._remaining_links(members, shingles).collect()))
    group = list(range(61))
    for a, b in links:
        group = [group[a] if g == group[b] else g for g in group]
    assert len(set(group)) == 3 and len(links) < 61 * 4
