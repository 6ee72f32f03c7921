"""Near duplicates by chosen paths against all pairs."""

import random
from pathlib import Path

from test_copies_and_links import shingles, smallest_reachable

from tillroll.llm import chosen_paths
from tillroll.session import checkpoint_root


def components(texts):
    sets = [shingles(t) for t in texts]
    links = [
        (i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
        if a and b and 100 * len(a & b) >= 85 * len(a | b)
    ]
    return [(i, len(sets[i]), c, i == c) for i, c in smallest_reachable(range(len(texts)), links).items()]


def test_equals_all_pairs(spark, docs, no_docs, texts):
    found = chosen_paths.near_duplicates(docs)
    assert found.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    expected = components(texts)
    assert sorted(map(tuple, found.collect())) == expected
    assert 10 < sum(not kept for *_, kept in expected)
    assert chosen_paths.near_duplicates(no_docs).count() == 0


def test_common_passages_and_large_groups(spark):
    # Sixty texts share most of a passage without being similar, and as many are close copies.
    draw = random.Random(3)
    word = lambda: f"w{draw.randrange(3000)}"
    passage, original = [word() for _ in range(60)], [word() for _ in range(150)]
    made_up = [" ".join([*passage, *(word() for _ in range(30))]) for _ in range(60)]
    for _ in range(60):
        copy = list(original)
        copy[draw.randrange(150)] = word()
        made_up.append(" ".join(copy))
    table = spark.createDataFrame([*enumerate(made_up), (5, made_up[5])], "doc_id long, text string")
    expected = components(made_up)
    assert sorted(map(tuple, chosen_paths.near_duplicates(table).collect())) == sorted([*expected, expected[5]])
    assert sum(kept for *_, kept in expected) == 61


def test_keeps_less_than_the_texts(spark):
    # Long texts of made-up words, each third one a close copy of the one before.
    draw = random.Random(5)
    made_up = [" ".join(f"w{draw.randrange(10**6)}" for _ in range(3000)) for _ in range(60)]
    made_up[2::3] = [text + " end" for text in made_up[1::3]]
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    before = {path for path in root.rglob("*.parquet") if path.is_file()}
    table = spark.createDataFrame(enumerate(made_up), "doc_id long, text string")
    found = {row.doc_id: row.component_id for row in chosen_paths.near_duplicates(table).collect()}
    assert found == {i: i - (i % 3 == 2) for i in range(60)}
    kept = sum(path.stat().st_size for path in root.rglob("*.parquet") if path.is_file() and path not in before)
    assert kept < sum(map(len, made_up)) / 2
