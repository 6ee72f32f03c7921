"""Hard negatives against all pairs in plain Python."""

import random

import pytest
from pyspark.sql import functions as F

from tillroll.llm import hard_negatives as H

SCHEMA = "vec_id long, label int, embedding array<float>, norm string"


def all_pairs(rows, is_anchor):
    whole = lambda v: v is not None and all(x is not None and abs(x) < float("inf") for x in v)
    rows = [(i, label, [int(256 * x // 1) for x in v]) for i, label, v in rows if label is not None and whole(v)]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    for i, label, v in filter(is_anchor, rows):
        near = sorted((-score(v, w), j) for j, other, w in rows if other == label and j != i)[:5]
        far = sorted((-score(v, w), j) for j, other, w in rows if other != label)
        for s, positive in near:
            fit = [(n, j) for n, j in far if -50 * s <= -100 * n <= -95 * s][:3]
            for rank, (n, j) in enumerate(fit, 1):
                yield i, positive, rank, j, -s, -n


def made_up(seed, n, spread):
    """Vectors around a few centres, with repeated ones, ties and useless rows."""
    draw = random.Random(seed)
    centres = [[draw.gauss(0, 1) for _ in range(12)] for _ in range(6)]
    rows = []
    for i in range(n):
        length, centre = draw.choice([0.2, 1, 1, 3]), draw.choice(centres)
        rows.append((i, draw.randrange(4), [length * (x + draw.gauss(0, spread)) for x in centre]))
    rows += [(n + i, i % 4, rows[3][2]) for i in range(40)]
    rows += [(n + 50, None, rows[0][2]), (n + 51, 1, None), (n + 52, 1, [None] * 12), (n + 53, 1, [float("nan")] * 12)]
    rows += [(n + 54, 1, [float("inf")] * 12), (n + 55, 1, []), (n + 56, 1, [1.0, 2.0]), (n + 57, 2, [0.0] * 12), (n + 58, 9, [0.5] * 12)]
    return rows


@pytest.mark.parametrize("spread", [0.05, 0.4, 3])
def test_equals_all_pairs(spark, spread, monkeypatch):
    import numpy as np

    rows = [(i, label, v and [x if x is None else float(np.float32(x)) for x in v]) for i, label, v in made_up(1, 500, spread)]
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    found = H.hard_negatives(H.vectors(table), F.col("vec_id") % 9 == 0)
    expected = sorted(all_pairs(rows, lambda r: r[0] % 9 == 0))
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 100


def test_pruned_search_finds_the_same(monkeypatch):
    # Buckets, candidate ranges and blocks of anchors in one process, where they can be made small.
    import numpy as np
    import pyarrow as pa

    monkeypatch.setattr(H, "TOGETHER", 16)
    rows = [r for r in made_up(2, 900, 0.05)[:900]]
    vecs = np.floor(256 * np.array([r[2] for r in rows])).astype(np.int32)
    norms = np.sqrt((vecs.astype(float) ** 2).sum(axis=1))
    order = np.argsort(-norms, kind="stable")
    table = pa.table({
        "vec_id": order, "label": np.array([r[1] for r in rows], np.int32)[order],
        "vec": pa.array(vecs[order].tolist(), pa.list_(pa.int32())), "norm": norms[order],
    })
    anchors = table.take(np.arange(0, 900, 20))
    bounds = lambda v: pa.array([[v]] * len(anchors), pa.list_(pa.int64()))
    search = H._Search(anchors.append_column("lows", bounds(-(2**62))).append_column("highs", bounds(2**62)), 3, False)
    pruned = []
    ranges = search._ranges
    search._ranges = lambda *a: pruned.append(ranges(*a)) or pruned[-1]
    for start in range(0, 900, 64):
        search.bucket(table.slice(start, 64))
    found = {(r["anchor_id"], r["match_id"], r["score"]) for r in search.found().to_pylist()}
    labels, expected = [r[1] for r in rows], set()
    for i in anchors["vec_id"].to_pylist():
        scores = vecs @ vecs[i].astype(np.int64)
        best = sorted((-s, j) for j, s in enumerate(scores.tolist()) if labels[j] != labels[i])[:3]
        expected |= {(i, j, -s) for s, j in best}
    assert found == expected
    counts = np.concatenate([p[3].min(axis=1) for p in pruned])
    assert (counts < 6).mean() > 0.2


def test_no_anchors_and_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert H.hard_negatives(H.vectors(empty), F.lit(True)).count() == 0
    one = spark.createDataFrame([(1, 1, [1.0], "x")], SCHEMA)
    assert H.hard_negatives(H.vectors(one), F.lit(True)).count() == 0
