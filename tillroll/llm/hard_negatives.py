"""Hard negatives for contrastive training: rows of other labels that are nearly,
but not quite, as close to an anchor as its positives.

Both searches, for positives and for negatives, look for the largest inner products
within a band of scores, by coordinate pruning. Rows stream by in buckets, from the
longest vector to the shortest. In a bucket each coordinate has its sorted list of
values. What an anchor has found so far gives the least cosine that still matters,
and with it the range in which a row's value must lie for each of the anchor's focus
coordinates, those with its largest values. The rows inside all ranges are
candidates, and their inner products are computed exactly.

Anchors are dealt into groups and rows into lanes. Each group meets each lane in one
task, which holds the anchors of its group and one bucket at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.llm.tables import partitions, stored

#: Anchors that a task holds, and rows of a bucket.
GROUP, BUCKET = 20_000, 4_096
#: Anchors that are compared with a bucket at once.
TOGETHER = 512
#: Coordinates whose ranges are intersected for each anchor.
FOCUS = 4
#: Largest share of a bucket for which candidates are gathered one by one.
FEW = 0.1
#: Components are whole numbers of `vectors` per unit.
SCALE = 256

_FOUND = "anchor_id long, slot int, match_id long, score long"


def vectors(embeddings: DataFrame, vec_col: str = "embedding", id_col: str = "vec_id") -> DataFrame:
    """vec_id, label, vec (each component x as floor(256 x)) and norm.

    Rows with a null label, a null vector, or a null or non-finite component take
    no part. Fails on components from 2**31 / 256 on."""
    x = lambda c: F.floor(c.cast("double") * SCALE)
    finite = F.forall(vec_col, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(math.inf)))
    whole = embeddings.where(F.col("label").isNotNull() & F.col(vec_col).isNotNull() & finite)
    large = F.exists(vec_col, lambda c: F.abs(c.cast("double")) * SCALE >= 2.0**31)
    vec = F.when(large, F.raise_error(F.lit("a vector component is too large to score"))).otherwise(F.transform(vec_col, lambda c: x(c).cast("int")))
    rows = whole.select(F.col(id_col).cast("long").alias("vec_id"), "label", vec.alias("vec"))
    square = F.aggregate("vec", F.lit(0.0), lambda total, c: total + c.cast("double") * c.cast("double"))
    return rows.withColumn("norm", F.sqrt(square))


def closest(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The k highest scores in each band of each anchor: anchor_id, slot (the
    band's place, from 0), rank (from 1), match_id, score. Ties go to the smaller id.

    anchors: vec_id, label, vec, norm, and the bands' limits lows and highs, arrays
    of longs. rows: vec_id, label, vec, norm. Rows of the anchor's label are
    compared, itself left out, or those of all other labels. A shorter vector
    counts as filled up with zeros."""
    spark = rows.sparkSession
    groups = max(1, math.ceil(anchors.count() / GROUP))
    # A lane has at least a bucket of rows, so that few anchors aren't sent to many lanes.
    lanes = max(1, min(partitions(spark), math.ceil(rows.count() / BUCKET)))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    none = F.lit(None).cast("array<long>")
    cells = (
        anchors.select(deal(groups).alias("group"), every(lanes).alias("lane"), F.lit(0).alias("kind"), "vec_id", "label", "vec", "norm", "lows", "highs")
        .unionByName(rows.select(every(groups).alias("group"), deal(lanes).alias("lane"), F.lit(1).alias("kind"), "vec_id", "label", "vec", "norm", none.alias("lows"), none.alias("highs")))
        .repartition("group", "lane").sortWithinPartitions("group", "lane", "kind", F.desc("norm"))
    )

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for anchors_held, buckets in _cells(batches):
            search = _Search(anchors_held, k, same_label)
            for bucket in buckets:
                search.bucket(bucket)
            yield search.found()

    best = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "match_id")
    return cells.mapInArrow(searched, _FOUND).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, Iterator[pa.Table]]]:
    """The anchors of each cell, and its rows in buckets."""

    def runs() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy() for i in range(3)], axis=1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            for a, b in zip(cuts, cuts[1:]):
                if b > a:
                    yield tuple(keys[a].tolist()), batch.slice(a, b - a)

    parts = runs()
    ahead = next(parts, None)

    def same(key: tuple) -> Iterator[pa.RecordBatch]:
        nonlocal ahead
        while ahead and ahead[0] == key:
            part, ahead = ahead[1], next(parts, None)
            yield part

    def buckets(key: tuple) -> Iterator[pa.Table]:
        held = []
        for part in same(key):
            held.append(part)
            while sum(p.num_rows for p in held) >= BUCKET:
                whole = pa.Table.from_batches(held)
                yield whole.slice(0, BUCKET)
                held = whole.slice(BUCKET).to_batches()
        if held:
            yield pa.Table.from_batches(held)

    while ahead:
        cell = ahead[0][:2]
        anchors = list(same((*cell, 0)))
        if anchors:
            yield pa.Table.from_batches(anchors), buckets((*cell, 1))
        for _ in same((*cell, 1)):
            pass


def _matrix(vecs: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows, filled up with zeros."""
    vecs = vecs.combine_chunks()
    sizes = vecs.value_lengths().to_numpy()
    table = np.zeros((len(sizes), sizes.max(initial=0)))
    table[np.arange(table.shape[1]) < sizes[:, None]] = vecs.flatten().to_numpy()
    return table


def _widened(table: np.ndarray, width: int) -> np.ndarray:
    return np.pad(table, ((0, 0), (0, width - table.shape[1]))) if table.shape[1] < width else table


class _Search:
    """Anchors and the best scores they have found in each of their bands."""

    def __init__(self, anchors: pa.Table, k: int, same_label: bool):
        self.k, self.same = k, same_label
        self.ids, self.labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        self.vecs, self.norms = _matrix(anchors["vec"]), anchors["norm"].to_numpy()
        self.slots = len(anchors["lows"][0])
        shape = (len(self.ids), self.slots)
        self.lows = anchors["lows"].combine_chunks().flatten().to_numpy().reshape(shape)
        self.highs = anchors["highs"].combine_chunks().flatten().to_numpy().reshape(shape)
        # The scores that a match must reach, and the matches so far.
        self.least = self.lows.copy()
        self.matches = {start: np.empty((0, 4), np.int64) for start in range(0, len(self.ids), TOGETHER)}

    def bucket(self, rows: pa.Table) -> None:
        ids, labels, vecs, norms = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vec"]), rows["norm"].to_numpy()
        width = max(vecs.shape[1], self.vecs.shape[1])
        vecs, self.vecs = _widened(vecs, width), _widened(self.vecs, width)
        largest = max(np.abs(vecs).max(initial=0), 1) * max(np.abs(self.vecs).max(initial=0), 1) * width
        if largest >= 2**53:
            raise ValueError("vector components are too large to score exactly")
        if largest < 2**24:
            vecs = vecs.astype(np.float32)
        shares = vecs / np.maximum(norms, 1)[:, None]
        order = np.argsort(shares, axis=0)
        lists = np.take_along_axis(shares, order, axis=0)
        for start in self.matches:
            some = np.arange(start, min(start + TOGETHER, len(self.ids)))
            low, high, focus, counts = self._ranges(some, norms, lists)
            found = []
            few = (counts.min(axis=1, initial=len(ids)) <= FEW * len(ids))
            for i in np.flatnonzero(few & (counts.min(axis=1, initial=len(ids)) > 0)):
                rarest = int(counts[i].argmin())
                at = np.searchsorted(lists[:, focus[i, rarest]], low[i, rarest])
                rows_in = order[at : at + counts[i, rarest], focus[i, rarest]]
                values = shares[rows_in[:, None], focus[i]]
                rows_in = rows_in[((values >= low[i]) & (values <= high[i])).all(axis=1)]
                found.append((np.full(len(rows_in), some[i]), rows_in, vecs[rows_in] @ self.vecs[some[i]].astype(vecs.dtype)))
            many = some[~few]
            if len(many):
                scores = self.vecs[many].astype(vecs.dtype) @ vecs.T
                scores[(self.labels[many][:, None] == labels) != self.same] = -np.inf
                a, r = np.nonzero(scores >= self.least[many].min(axis=1)[:, None])
                found.append((many[a], r, scores[a, r]))
            if found:
                self._keep(start, *(np.concatenate(c) for c in zip(*found)), ids, labels)

    def _ranges(self, some: np.ndarray, norms: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, ...]:
        """For each anchor its focus coordinates, the feasible range of a row's share
        in each, and how many rows of the bucket lie in it."""
        vecs, length = self.vecs[some], self.norms[some]
        reach = np.maximum(length * norms.max(initial=0), 1)
        cosine = (self.least[some].min(axis=1) - 1e-6 * reach) / reach
        width = min(FOCUS, vecs.shape[1])
        focus = np.argpartition(-np.abs(vecs), width - 1, axis=1)[:, :width] if width else np.zeros((len(some), 0), int)
        own = np.arccos(np.clip(np.take_along_axis(vecs, focus, axis=1) / np.maximum(length, 1)[:, None], -1, 1))
        # A row this close to the anchor is as close to it in the angle to every axis. Only
        # a positive bound holds for the shorter vectors of the bucket as well.
        apart = np.where(cosine > 0, np.arccos(np.clip(cosine, -1, 1)), np.pi)[:, None]
        low, high = np.cos(np.minimum(own + apart, np.pi)) - 1e-6, np.cos(np.maximum(own - apart, 0)) + 1e-6
        counts = np.zeros(focus.shape, int)
        for c in np.unique(focus):
            at = focus == c
            counts[at] = np.searchsorted(lists[:, c], high[at], "right") - np.searchsorted(lists[:, c], low[at])
        counts[cosine > 1] = 0
        return low, high, focus, counts

    def _keep(self, start: int, anchors: np.ndarray, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        """Adds candidates of the anchors from `start` on, keeps the k best of each
        band, and raises what later ones must reach."""
        fits = (self.labels[anchors] == labels[rows]) == self.same
        if self.same:
            fits &= self.ids[anchors] != ids[rows]
        anchors, matches, scores = anchors[fits], ids[rows[fits]], scores[fits].astype(np.int64)
        held = [self.matches[start]]
        for slot in range(self.slots):
            inside = (scores >= self.least[anchors, slot]) & (scores <= self.highs[anchors, slot])
            held.append(np.stack([anchors[inside], np.full(inside.sum(), slot), matches[inside], scores[inside]], axis=1))
        best = np.concatenate(held)
        best = best[np.lexsort((best[:, 2], -best[:, 3], best[:, 1], best[:, 0]))]
        band = best[:, 0] * self.slots + best[:, 1]
        place = np.arange(len(best)) - np.searchsorted(band, band)
        last = best[place == self.k - 1]
        self.least[last[:, 0], last[:, 1]] = last[:, 3]
        self.matches[start] = best[place < self.k]

    def found(self) -> pa.RecordBatch:
        rows = np.concatenate([*self.matches.values()])
        columns = [self.ids[rows[:, 0]], rows[:, 1].astype(np.int32), rows[:, 2], rows[:, 3]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "slot", "match_id", "score"])


def hard_negatives(rows: DataFrame, is_anchor, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95) -> DataFrame:
    """For each anchor and each of its positives, the closest rows of other labels
    whose score is from `least` to `most` percent of the positive's: anchor_id,
    positive_id, rank (from 1), negative_id, positive_score, negative_score.

    rows: see `vectors`; is_anchor: a condition on them. An anchor's positives are
    the closest other rows of its label. Anchors without positives, and positives
    without such negatives, give no rows. Repeated ids are compared as they are."""
    rows = stored(rows, "vectors")
    anchors = rows.where(is_anchor)
    any_score = {"lows": F.array(F.lit(-(2**62))), "highs": F.array(F.lit(2**62))}
    near = stored(closest(anchors.withColumns(any_score), rows, positives, same_label=True), "positives")
    # Whole bounds: least * score <= 100 * negative <= most * score.
    low, high = -F.floor(-least * F.col("score") / F.lit(100)), F.floor(most * F.col("score") / F.lit(100))
    bands = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "match_id", "score", low.alias("low"), high.alias("high")))).alias("_p"))
    # Anchors with fewer positives get empty bands in place of the rest.
    limit = lambda name, missing: F.transform(F.sequence(F.lit(1), F.lit(positives)), lambda i: F.coalesce(F.get("_p", i - 1)[name], F.lit(missing)).cast("long")).alias(name + "s")
    banded = anchors.join(bands, F.col("vec_id") == F.col("anchor_id")).select("vec_id", "label", "vec", "norm", limit("low", 2**62), limit("high", -(2**62)))
    found = closest(banded, rows, negatives, same_label=False)
    chosen = near.select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("match_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(chosen, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("match_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
