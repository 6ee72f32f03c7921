"""Token ids in compressed files, by Re-Pair grammars with random access.

The documents lie in the files in ascending order of their ids, in blocks of
about a million tokens. In a block, frequent pairs of neighbouring ids are
replaced by new symbols, again and again, each with a rule that says which pair
it stands for. No symbol reaches across the end of a document, and the length
of what each rule expands to is stored, so any document, or any token of it,
can be read without expanding the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.llm.tables import mapped, partitions
from tillroll.llm.tokens import text_encoder

#: Tokens after which a block is closed; bounds a task's memory.
BLOCK = 1 << 20
#: Times that pairs are counted and replaced, and rules made each time at most.
ROUNDS, RULES = 5, 3_000
#: A pair must occur so often in a block for a rule to save space.
FREQUENT = 24
#: Slots that pairs are hashed to, a power of two, and symbols that are hashed at a
#: time. Both keep arrays small: large ones take longer to allocate than to fill.
SLOTS, SLICE = 1 << 18, 1 << 16

#: part: place of the file in the order of ids; doc_ids, starts (tokens of the
#: part before the document), lengths and ends (symbols of the block up to the
#: document's end) have an entry per document; the rest are integer arrays.
FILE_SCHEMA = (
    "part int, block int, doc_ids array<long>, starts array<long>, lengths array<long>, ends array<long>, "
    "first_symbol long, rules binary, rule_lengths binary, symbols binary"
)
_FILE_TYPES = {
    "part": pa.int32(), "block": pa.int32(), "doc_ids": pa.list_(pa.int64()), "starts": pa.list_(pa.int64()),
    "lengths": pa.list_(pa.int64()), "ends": pa.list_(pa.int64()), "first_symbol": pa.int64(),
    "rules": pa.binary(), "rule_lengths": pa.binary(), "symbols": pa.binary(),
}


def _slots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The slots of pairs of symbols (unsigned 32-bit integers)."""
    mixed = left * np.uint32(0x9E3779B1) + right * np.uint32(0x85EBCA77)
    return mixed >> np.uint32(33 - SLOTS.bit_length())


def compress(ids: np.ndarray, ends: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """The Re-Pair grammar of ids: the first new symbol, the pair behind each
    new symbol, the symbols that remain, and how many of them lie before the
    end of each document. ends: ids before the end of each document."""
    symbols = ids.astype("<u4")
    last = np.zeros(len(ids), bool)
    last[ends - 1] = True
    first = int(ids.max()) + 1 if len(ids) else 0
    rules = np.empty((0, 2), np.int64)
    for _ in range(ROUNDS):
        left, right = symbols[:-1], symbols[1:]
        parts = [slice(start, start + SLICE) for start in range(0, max(1, len(left)), SLICE)]
        # Counts of hashed pairs are never too low, and rule out most pairs cheaply.
        slots = [_slots(left[part], right[part]) for part in parts]
        often = sum(np.bincount(s, minlength=SLOTS) for s in slots) >= FREQUENT
        found = [np.flatnonzero(often[s] & ~last[:-1][part]) for s, part in zip(slots, parts)]
        pairs = [(left[part][f].astype(np.int64) << 32) | right[part][f] for f, part in zip(found, parts)]
        values, counts = zip(*(np.unique(p, return_counts=True) for p in pairs))
        values, same = np.unique(np.concatenate(values), return_inverse=True)
        counts = np.bincount(same, np.concatenate(counts))
        top = np.argsort(-counts, kind="stable")[:RULES]
        chosen = np.sort(values[top[counts[top] >= FREQUENT]])
        if not len(chosen):
            break
        # A slot leads to its rule. Of chosen pairs that share one, the last gets a rule.
        places = _slots((chosen >> 32).astype("<u4"), chosen.astype("<u4"))
        rule_of = np.zeros(SLOTS, np.int64)
        rule_of[places] = np.arange(len(chosen))
        kept = rule_of[places] == np.arange(len(chosen))
        chosen = chosen[kept]
        rule_of[places[kept]] = np.arange(len(chosen))
        rule = [rule_of[s[f]] for s, f in zip(slots, found)]
        fits = [np.flatnonzero(chosen[r] == p) for r, p in zip(rule, pairs)]
        at = np.concatenate([f[fit] + part.start for f, fit, part in zip(found, fits, parts)])
        rule = np.concatenate([r[fit] for r, fit in zip(rule, fits)])
        # Of pairs that overlap in a row, every other one is replaced.
        order = np.arange(len(at))
        begins = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, order, 0))
        every_other = np.flatnonzero((order - begins) % 2 == 0)
        at, rule = at[every_other], rule[every_other]
        symbols[at] = first + len(rules) + rule
        last[at] = last[at + 1]
        stay = np.ones(len(symbols), bool)
        stay[at + 1] = False
        stay = np.flatnonzero(stay)
        symbols, last = symbols[stay], last[stay]
        rules = np.concatenate([rules, np.stack([chosen >> 32, chosen & 0xFFFFFFFF], axis=1)])
    return first, rules, symbols, np.flatnonzero(last) + 1


def expansions(first: int, rules: np.ndarray) -> list[np.ndarray]:
    """The ids that each new symbol stands for."""
    full: list[np.ndarray] = []
    for pair in rules.tolist():
        full.append(np.concatenate([full[s - first] if s >= first else np.array([s], "<u4") for s in pair]))
    return full


def expand(symbols: np.ndarray, first: int, full: list[np.ndarray]) -> np.ndarray:
    """The ids behind a run of symbols."""
    lengths = np.array([1, *map(len, full)])
    starts = np.cumsum(lengths) - lengths
    table = np.concatenate([np.zeros(1, "<u4"), *full])
    entry = np.maximum(symbols.astype(np.int64) - first + 1, 0)
    size = lengths[entry]
    begin = np.cumsum(size) - size
    ids = table[np.repeat(starts[entry] - begin, size) + np.arange(size.sum())]
    plain = entry == 0
    ids[begin[plain]] = symbols[plain]
    return ids


def write_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Writes all documents' ids, each followed by end_id, to a new folder.

    A null text is empty. Rows that repeat an id stand next to each other."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = text_encoder(tokenizer_file), TaskContext.get().partitionId()
        doc_ids, ids, tokens, before, block = [], [], 0, 0, 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                ids.append(np.append(encoder.ids(text.as_py()), np.uint32(end_id)))
                tokens += len(ids[-1])
                if tokens >= BLOCK:
                    yield _block(part, block, before, doc_ids, ids)
                    doc_ids, ids, tokens, before, block = [], [], 0, before + tokens, block + 1
        if doc_ids:
            yield _block(part, block, before, doc_ids, ids)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange(partitions(docs.sparkSession), "doc_id").sortWithinPartitions("doc_id")
    mapped(ordered, blocks, FILE_SCHEMA).write.parquet(path)


def _block(part: int, block: int, before: int, doc_ids: list[int], ids: list[np.ndarray]) -> pa.RecordBatch:
    lengths = np.array([len(x) for x in ids])
    ends = np.cumsum(lengths)
    first, rules, symbols, symbol_ends = compress(np.concatenate(ids), ends)
    full = expansions(first, rules)
    row = [
        part, block, doc_ids, (before + ends - lengths).tolist(), lengths.tolist(), symbol_ends.tolist(), first,
        rules.astype("<u4").tobytes(), np.array([len(x) for x in full], "<u4").tobytes(), symbols.astype("<u4").tobytes(),
    ]
    return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, _FILE_TYPES.values())], list(_FILE_TYPES))


def document_ids(row: dict, doc: int, full: list[np.ndarray] | None = None) -> np.ndarray:
    """The ids of one document of a block (its place in doc_ids), read from its
    own symbols alone."""
    begin = row["ends"][doc - 1] if doc else 0
    first = row["first_symbol"]
    if full is None:
        full = expansions(first, np.frombuffer(row["rules"], "<u4").reshape(-1, 2))
    return expand(np.frombuffer(row["symbols"], "<u4")[begin : row["ends"][doc]], first, full)


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """What the files in a folder hold: per document doc_id, start (ids of all
    documents before it), n_tokens, and ids_crc32 over its ids as little-endian
    unsigned 32-bit integers. Every id is read."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                full = expansions(row["first_symbol"], np.frombuffer(row["rules"], "<u4").reshape(-1, 2))
                ids = expand(np.frombuffer(row["symbols"], "<u4"), row["first_symbol"], full)
                ends = np.cumsum(row["lengths"]).tolist()
                sums = [zlib.crc32(ids[a:b]) for a, b in zip([0, *ends], ends)]
                columns = [[row["part"]] * len(sums), row["doc_ids"], row["starts"], row["lengths"], sums]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, [pa.int32(), *[pa.int64()] * 4])],
                    ["part", "doc_id", "_start", "n_tokens", "ids_crc32"],
                )

    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    # One row for each file written: its tokens, and those of the files before.
    sizes = files.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("_tokens"))
    before = sizes.select(
        "part", F.coalesce(F.sum("_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before")
    )
    return (
        files.mapInArrow(documents, "part int, doc_id long, _start long, n_tokens long, ids_crc32 long")
        .join(before, "part")
        .select("doc_id", (F.col("_before") + F.col("_start")).alias("start"), "n_tokens", "ids_crc32")
    )
