"""Exact copies, near duplicates, components and shards against plain Python."""

import hashlib
from collections import Counter, defaultdict
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.exact_copies import copy_groups, without_copies
from tillroll.llm.near_duplicates import link_counts, near_duplicates, one_of_each
from tillroll.llm.sharding import balanced_shards, cut_links
from tillroll.session import stored


def smallest_reachable(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def test_copies_keep_the_largest_id(docs, no_docs, texts):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    expected = {
        (i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g
    }
    assert {tuple(r) for r in copy_groups(docs).collect()} == expected
    kept = without_copies(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {max(g) for g in groups.values()}
    assert copy_groups(no_docs).count() == 0


def test_repeated_ids_lose_no_text(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a"), (3, None), (3, "c")], "doc_id long, text string")
    assert {tuple(r) for r in without_copies(rows).collect()} == {(1, "b"), (2, "a"), (3, None), (3, "c")}


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(docs, no_docs, texts):
    sets = [shingles(t) for t in texts]
    links = [
        (i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
        if a and b and 100 * len(a & b) >= 80 * len(a | b)
    ]
    expected = smallest_reachable(range(len(texts)), links)
    found = near_duplicates(docs).collect()
    n_links = Counter(i for link in links for i in link)
    assert {tuple(r) for r in found} == {(i, len(sets[i]), n_links[i], c) for i, c in expected.items()}
    assert len(set(expected.values())) < len(texts) - 12
    assert {r.doc_id for r in one_of_each(docs).collect()} == set(expected.values())
    assert near_duplicates(no_docs).count() == 0


def test_links_are_counted_once_however_a_component_is_dealt_out(spark):
    # Windows over a row of numbers: near ones are similar, all are one component.
    sets = [(i, list(range(i, i + 40 + i % 3)), 40 + i % 3, 1 + i % 2) for i in range(60)]
    similar = lambda a, b: 100 * len({*a} & {*b}) >= 80 * len({*a} | {*b})
    expected = {(i, sum(d for j, b, _, d in sets if i != j and similar(a, b))) for i, a, _, _ in sets}
    table = spark.createDataFrame(sets, "set_id long, tokens array<long>, n long, copies long")
    together = table.select("set_id", F.lit(0).cast("long").alias("component"))
    for block in (1, 7, 1000):
        assert {tuple(r) for r in link_counts(table, together, block).collect()} == expected


def test_components_of_a_path_and_a_ring(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (102, 100), (7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == smallest_reachable([*range(41), 100, 101, 102], links)


def test_shards_are_even_and_keep_links(spark):
    rows = [(i, f"g{i % 30}" if i < 300 else "hot" if i < 600 else None) for i in range(1003)]
    placed = balanced_shards(spark.createDataFrame(rows, "id long, link string"), 8)
    shards = defaultdict(list)
    for r in placed.collect():
        shards[r.shard].append(r.slot)
    assert sorted(map(len, shards.values())) in ([125] * 5 + [126] * 3,)
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    cuts = {r.link: r for r in cut_links(placed).collect()}
    assert {k for k, r in cuts.items() if r.n_shards > 1} == {"hot"}
    assert (cuts["hot"].n_rows, cuts["hot"].n_shards) == (300, 3)
    empty = spark.createDataFrame([], "id long, link string")
    assert balanced_shards(empty, 8).count() == 0
    assert Counter(r.shard for r in balanced_shards(empty.unionByName(placed.select("id", F.lit(None).cast("string").alias("link"))), 4).collect()).keys() == {0, 1, 2, 3}


def test_a_third_of_all_rows_takes_no_more_shards_than_it_fills(spark):
    rows = [(i, "hot" if i < 320 else f"g{i % 200}" if i < 720 else None) for i in range(960)]
    cuts = {r.link: r.n_shards for r in cut_links(balanced_shards(spark.createDataFrame(rows, "id long, link string"), 16)).collect()}
    assert cuts.pop("hot") == 6
    assert len(cuts) == 200 and set(cuts.values()) == {1}


def test_shards_follow_links_from_document_to_document(spark):
    # Paths of six documents: each knows only the next, and documents without links fill up.
    nodes = spark.range(400)
    pairs = [(d, f"{d}-{d + 1}") for d in range(240) if d % 6 < 5]
    links = spark.createDataFrame([r for d, name in pairs for r in ((d, name), (d + 1, name))] + [(9999, "0-1"), (3, None)], "id long, link string")
    shard = {r.id: r.shard for r in balanced_shards(nodes, 4, links).collect()}
    assert sorted(Counter(shard.values()).values()) == [100] * 4
    # Dealt out at random, three quarters of all links are cut.
    assert sum(shard[d] != shard[d + 1] for d, _ in pairs) <= len(pairs) // 4


def test_plans_of_components_do_not_multiply_those_of_their_links(spark, monkeypatch, capsys):
    parts = [stored(spark.createDataFrame([(i, i + 1)], "a long, b long"), "links") for i in range(8)]
    reads = []

    def noted(df, name):
        df.explain()
        reads.append(capsys.readouterr().out.count("FileScan"))
        return stored(df, name)

    monkeypatch.setattr("tillroll.llm.components.stored", noted)
    rows = components(reduce(DataFrame.unionByName, parts)).collect()
    assert sorted(map(tuple, rows)) == [(i, 0) for i in range(9)]
    assert max(reads) <= 24, reads
