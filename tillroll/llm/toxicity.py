"""Toxicity by a classifier chain over labelled categories.

The categories are predicted one after the other. Each has a linear model over
the words and word stems of a text, and over the probabilities of the
categories before it. While training, those probabilities come from models that
have not seen the document (out-of-fold), so later models learn from earlier
ones as they will find them on new texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import mapped, stored

#: Labelled documents that a chain is trained on at most, chosen by a hash of
#: their id; this bounds what the driver holds, whatever the corpus.
TRAINED_ON = 8_000
#: Words and stems used for each category: those that tell most about it.
SIGNS = 500
STEM = 4
FOLDS = 3

_EDGES = ".,;:!?\"'()[]{}«»*"


def signs(text: str | None) -> set[str]:
    """The distinct words of a text in lower case, and their first letters."""
    words = {w.strip(_EDGES) for w in (text or "").lower().split()}
    return words | {w[:STEM] + "*" for w in words}


@dataclass
class Chain:
    """A trained chain: weights has a row per category, over the signs and then
    the earlier categories; bias has an entry per category."""

    categories: list[str]
    signs: dict[str, int]
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, text: str | None) -> list[float]:
        """The probability of each category; those of a text without any known
        sign (empty or null, for instance) follow from the biases."""
        found = [self.signs[s] for s in self.signs.keys() & signs(text)]
        known: list[float] = []
        for row, bias in zip(self.weights, self.bias):
            score = row[found].sum() + row[len(self.signs) :][: len(known)] @ np.array(known) + bias
            known.append(float(1 / (1 + np.exp(-np.clip(score, -50, 50)))))
        return known


def trained(docs: DataFrame, labels: DataFrame, categories: Sequence[str], id_col: str = "doc_id", text_col: str = "text") -> Chain:
    """A chain for 0/1 columns of labels, in the order given.

    Rows with a null in one of the categories are left out, as are labels
    without a document. Without any labelled row every probability is 0.5."""
    spark, categories = docs.sparkSession, list(categories)
    chosen = (
        labels.select(F.col(id_col).alias("_id"), *[F.col(c).cast("int").alias(f"_y{i}") for i, c in enumerate(categories)])
        .dropna().orderBy(F.xxhash64("_id"), "_id").limit(TRAINED_ON)
    )

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([list(signs(t)) for t in batch.column(batch.num_columns - 1).to_pylist()], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], [*batch.schema.names[:-1], "signs"])

    targets = [f"_y{i}" for i in range(len(categories))]
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(chosen), "_id")
    rows = stored(
        mapped(
            texts.select(F.col("_id").cast("long").alias("_id"), *targets, "_text"), signed,
            "_id long, " + ", ".join(f"{t} int" for t in targets) + ", signs array<string>",
        ),
        "labelled-signs",
    )
    totals = rows.agg(F.count(F.lit(1)), *[F.sum(t) for t in targets]).first()
    counts = rows.select(*targets, F.explode("signs").alias("sign")).groupBy("sign").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(t).alias(t) for t in targets]
    ).where("n > 2")
    known: dict[str, int] = {}
    for target, positive in zip(targets, totals[1:]):
        # How far presence of the sign and the category depend on each other (chi-square).
        n, p, a = F.col("n"), F.lit(float(positive or 0)), F.col(target)
        strength = F.pow(a * totals[0] - n * p, 2) / (n * (F.lit(totals[0] + 1) - n))
        for r in counts.orderBy(strength.desc(), "sign").limit(SIGNS).select("sign").collect():
            known.setdefault(r.sign, len(known))

    names = F.array(*map(F.lit, known)) if known else F.array().cast("array<string>")
    kept = rows.select("_id", *targets, F.array_intersect("signs", names).alias("signs")).orderBy("_id").collect()
    x = np.zeros((len(kept), len(known)), np.float32)
    for i, r in enumerate(kept):
        x[i, [known[s] for s in r.signs]] = 1
    y = np.array([[r[t] for t in targets] for r in kept], np.float32).reshape(len(kept), len(targets))
    return Chain(categories, known, *fit_chain(x, y))


def fit_chain(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights and biases of the chain over features x and labels y."""
    weights = np.zeros((y.shape[1], x.shape[1] + y.shape[1]))
    bias = np.zeros(y.shape[1])
    fold = np.arange(len(x)) % FOLDS
    for k in range(y.shape[1]):
        weights[k, : x.shape[1]], bias[k] = fit_linear(x, y[:, k])
        if k + 1 < y.shape[1]:
            unseen = np.zeros((len(x), 1), np.float32)
            for f in range(FOLDS):
                w, b = fit_linear(x[fold != f], y[fold != f, k])
                unseen[fold == f, 0] = 1 / (1 + np.exp(-np.clip(x[fold == f] @ w + b, -50, 50)))
            x = np.hstack([x, unseen])
    return weights, bias


def fit_linear(x: np.ndarray, y: np.ndarray, steps: int = 600, ridge: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression by accelerated gradient descent."""
    if not len(x):
        return np.zeros(x.shape[1], np.float32), 0.0
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    # The largest curvature of the loss bounds the step.
    v = np.ones(x.shape[1], np.float32)
    for _ in range(10):
        v = x.T @ (x @ v)
        top = float(np.linalg.norm(v))
        v /= top
    step = 1 / (top / (4 * len(x)) + ridge)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for i in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ ahead, -50, 50)))
        slope = x.T @ (p - y) / len(x) + ridge * ahead
        new = ahead - step * slope
        ahead = new + i / (i + 3) * (new - w)
        w = new
    return w[:-1], float(w[-1])


def scored(docs: DataFrame, chain: Chain, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of docs: doc_id and p_<category> for each category of the chain."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [chain.probabilities(t.as_py()) for t in batch.column(1)]
            columns = [pa.array([p[k] for p in found], pa.float64()) for k in range(len(names))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *names])

    names = [f"p_{c}" for c in chain.categories]
    return mapped(docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col), score, "doc_id long, " + ", ".join(f"`{n}` double" for n in names)
    )


def without_toxic(docs: DataFrame, chain: Chain, limit: float, text_col: str = "text") -> DataFrame:
    """The rows of docs, with all their columns, whose last category in the
    chain is less probable than limit."""
    place = docs.columns.index(text_col)

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([chain.probabilities(t.as_py())[-1] < limit for t in batch.column(place)], pa.bool_()))

    return mapped(docs, passing, docs.schema)
