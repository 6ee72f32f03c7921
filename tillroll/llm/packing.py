"""Packing tokenized documents into as few fixed-length sequences as possible.

How well documents pack depends only on how many there are of each length, and
there are no more lengths than tokens in a sequence. So the counts per length
are packed first, by bin completion, into fillings that each repeat many times;
then every document finds its place from its number among those of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import mapped, numbered, partitions, stored
from tillroll.llm.tokens import text_encoder

#: Steps after which the search gives up a number of sequences and tries a larger
#: one. Finding the fewest can take exponential time.
STEPS = 3_000


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, length: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's tokens, end_id added, as pieces of at most `length`.

    Only longer documents are cut; all but their first piece are full. Columns:
    doc_id, piece, start, length, ids_crc32 (of the ids as little-endian
    unsigned 32-bit integers). A null text is empty: its one piece is end_id."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encoder.ids(text.as_py()), np.uint32(end_id)).astype("<u4")
                first = len(ids) % length or length
                starts = [0, *range(first, len(ids), length)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[a:b])))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    return mapped(docs.select(F.col(id_col).cast("long"), text_col), cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def packed(pieces: DataFrame, capacity: int) -> DataFrame:
    """pieces with sequence_id and offset, their place in sequences of at most
    `capacity` tokens, filled without gaps from offset 0.

    pieces: doc_id, piece, and length from 1 to capacity. An empty table gives
    no rows; equally long pieces are placed by a hash of their id."""
    spark = pieces.sparkSession
    pieces = stored(pieces, "pieces")
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = places(fillings(counts, capacity))
    places_df = spark.createDataFrame(
        runs or [(0, 0, 0, 0, 0)], "length long, _first long, _last long, _sequence long, offset long"
    )
    lane = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(partitions(spark)))
    return (
        numbered(pieces, ["length"], lane, ["doc_id", "piece"], "_n")
        .join(F.broadcast(places_df), "length")
        .where("_n >= _first AND _n < _last")
        .withColumn("sequence_id", F.col("_sequence") + F.col("_n") - F.col("_first"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


Fillings = list[tuple[tuple[int, ...], int]]


def fillings(counts: dict[int, int], capacity: int, steps: int = STEPS) -> Fillings:
    """Fillings (lengths in one sequence) and how often each is used, so that
    every length is used as often as counts says.

    The first packing is by best fit. While it needs more sequences than all
    tokens fill, a search tries to get by with that number, then with more."""
    left = {n: c for n, c in counts.items() if c > 0}
    best = best_fit(left, capacity)
    fewest, least = sum(times for _, times in best), -(-sum(n * c for n, c in left.items()) // capacity)
    extra = 0
    while least + extra < fewest:
        found = packed_into(left, capacity, least + extra, steps)
        if found:
            return found
        extra = 2 * extra + 1
    return best


def packed_into(counts: dict[int, int], capacity: int, sequences: int, steps: int) -> Fillings | None:
    """Fillings for at most so many sequences; None if none are found.

    Branch and bound: each step uses one filling for the largest remaining
    length, and goes back to another when the waste so far is too much."""
    left, path = dict(counts), []
    spare = sequences * capacity - sum(n * c for n, c in left.items())
    branches = [choices(left, capacity, spare)]
    while branches and steps:
        filling, times = next(branches[-1], (None, 0))
        if filling is None:
            branches.pop()
            if path:
                filling, times = path.pop()
                spare += times * (capacity - sum(filling))
                for n in filling:
                    left[n] += times
            continue
        steps -= 1
        if times:
            path.append((filling, times))
            spare -= times * (capacity - sum(filling))
            for n in filling:
                left[n] -= times
            if not any(left.values()):
                return path
            branches.append(choices(left, capacity, spare))
    return None


def best_fit(counts: dict[int, int], capacity: int) -> Fillings:
    """Fillings that each take the largest length that fits, again and again."""
    left, result = dict(counts), []
    while left:
        room, filling = capacity, []
        for n in sorted(left, reverse=True):
            taken = min(left[n], room // n)
            filling += [n] * taken
            room -= n * taken
        times = min(left[n] // filling.count(n) for n in set(filling))
        result.append((tuple(filling), times))
        for n in filling:
            left[n] -= times
        left = {n: c for n, c in left.items() if c}
    return result


def choices(counts: dict[int, int], capacity: int, spare: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """The fillings that hold the largest length and waste `spare` tokens at
    most, from the least waste on: first used as often as possible, then once.

    Dominated fillings are listed as used 0 times. In them an unused length fits
    into the waste or in place of a smaller one, which never costs a sequence."""
    left = {n: c for n, c in counts.items() if c}
    largest = max(left)
    room = capacity - largest
    left[largest] -= 1
    sizes = sorted((n for n, c in left.items() if c and n <= room), reverse=True)
    # Bit k of reach[i] tells whether lengths from sizes[i] on can add up to k.
    reach = [1]
    for n in reversed(sizes):
        sums, copies, step = reach[-1], min(left[n], room // n), 1
        while copies:
            step = min(step, copies)
            sums |= sums << (n * step)
            copies -= step
            step *= 2
        reach.append(sums & ((2 << room) - 1))
    reach.reverse()

    def exactly(at: int, need: int, taken: tuple[int, ...]) -> Iterator[tuple[int, ...]]:
        if not need:
            yield taken
        while need and reach[at] >> need & 1 and at < len(sizes):
            n = sizes[at]
            at += 1
            for times in range(min(left[n], need // n), 0, -1):
                if reach[at] >> (need - times * n) & 1:
                    yield from exactly(at, need - times * n, taken + (n,) * times)

    for once in (False, True):
        for waste in range(min(spare, room) + 1):
            for rest in exactly(0, room - waste, ()):
                unused = [n for n in sizes if left[n] > rest.count(n)] if waste else []
                if any(0 < c - n <= waste for c in unused for n in {0, *rest}):
                    yield (largest, *rest), 0
                    continue
                filling = (largest, *rest)
                most = min((left[n] + (n == largest)) // filling.count(n) for n in set(filling))
                if waste:
                    most = min(most, spare // waste)
                if not once or most > 1:
                    yield filling, 1 if once else most


def places(used: Sequence[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first and last number among
    its pieces, the sequence of the first one, offset in the sequence)."""
    runs, seen, sequence = [], {}, 0
    for filling, times in used:
        offset = 0
        for n in filling:
            first = seen.get(n, 0)
            runs.append((n, first, first + times, sequence, offset))
            seen[n] = first + times
            offset += n
        sequence += times
    return runs
