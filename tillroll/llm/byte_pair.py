"""Byte-level BPE: encoding folds ranked merges over the bytes of words,
decoding concatenates the bytes of tokens.

Spark splits the texts into words. Each distinct word of a batch is folded once,
where its documents are read, and tasks hold the ids of recent words, a bounded
number. So nothing is shuffled, and neither words nor merges stay with Spark's
driver or in the plan.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import mapped
from tillroll.llm.tokens import WORDS_FIRST

#: Words whose ids a task holds, at most; about 200 bytes each.
FREQUENT_WORDS = 200_000

# Java's \s is ASCII only.
_WORDS = WORDS_FIRST.replace(r"[^\s", r"[^\p{IsWhite_Space}").replace(r"\s", r"\p{IsWhite_Space}").replace(r"\S", r"\P{IsWhite_Space}")


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: lines of a token in base64 and its rank."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def words_of(text: str) -> Column:
    """The words (pre-tokens) of a column of texts; a null text has none.
    Letters count as such from the Unicode version that Java knows."""
    return F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(_WORDS), F.lit(0))


def folded(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of a word. Each step merges the leftmost two neighbours that form the
    token of the lowest rank; a heap finds them, so long words take little longer."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    # Where the part that starts at a place ends, and where the part before it starts.
    ends, before = list(range(1, size + 1)), list(range(-1, size))
    pairs = [(ranks[word[i : i + 2]], i, i + 1, i + 2) for i in range(size - 1) if word[i : i + 2] in ranks]
    heapify(pairs)
    while pairs:
        _, start, middle, end = heappop(pairs)
        if ends[start] != middle or ends[middle] != end:
            continue  # One of the two has been merged since.
        ends[start], ends[middle], before[end] = end, 0, start
        if start:
            left = before[start]
            if (rank := ranks.get(word[left:end])) is not None:
                heappush(pairs, (rank, left, start, end))
        if end < size and (rank := ranks.get(word[start : ends[end]])) is not None:
            heappush(pairs, (rank, start, end, ends[end]))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[word[start : ends[start]]])
        start = ends[start]
    return ids


def encoded(
    docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text", held: int = FREQUENT_WORDS
) -> DataFrame:
    """Per row of docs: doc_id, n_tokens and ids, the text's token ids as decimals
    joined by commas. A null or empty text has no ids, an empty string; rows that
    repeat an id each get their own result. Tasks hold the ids of `held` recent
    words; the result doesn't depend on it."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = lru_cache(held)(lambda word: ",".join(map(str, folded(word.encode(), ranks))))
        for batch in batches:
            lists = batch.column("words")
            words = lists.flatten().dictionary_encode()
            ids = pa.array(map(ids_of, words.dictionary.to_pylist()), pa.string()).take(words.indices)
            ids = pc.binary_join(pa.ListArray.from_arrays(pc.subtract(lists.offsets, lists.offsets[0]), ids), ",")
            counts = pc.if_else(pc.equal(ids, ""), 0, pc.add(pc.count_substring(ids, ","), 1))
            yield pa.record_batch([batch.column("doc_id"), counts.cast(pa.int64()), ids], ["doc_id", "n_tokens", "ids"])

    split = docs.select(F.col(id_col).cast("long").alias("doc_id"), words_of(text_col).alias("words"))
    return mapped(split, encode, "doc_id long, n_tokens long, ids string")


def decoded(rows: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """rows of `encoded` with column `bytes`, the bytes behind their ids."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = dict(zip(ranks.values(), ranks))
        pieces = pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.binary())
        for batch in batches:
            ids = batch.column("ids")
            lists = pc.split_pattern(pc.if_else(pc.equal(ids, ""), None, ids), ",")
            found = pieces.take(lists.flatten().cast(pa.int32()))
            # The tokens' bytes lie one behind the other, so a text is where its first starts.
            _, places, content = found.buffers()
            places = pa.Array.from_buffers(pa.int32(), len(found) + 1, [None, places])
            starts = places.take(pc.subtract(lists.offsets, lists.offsets[0]))
            texts = pa.Array.from_buffers(pa.binary(), len(ids), [None, starts.buffers()[1], content])
            yield pa.record_batch([*batch.columns, texts], [*batch.schema.names, "bytes"])

    return mapped(rows, decode, rows.select("*", F.lit(b"").alias("bytes")).schema)
