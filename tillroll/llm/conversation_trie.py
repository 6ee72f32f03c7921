"""The prefix trie of conversations, from vertical bitmaps.

Conversations that begin alike share the nodes of a trie, and with them the work
of a model that has read a common beginning once. Conversations are dealt into
shards of neighbouring ids. A shard indexes each (position, turn) to the bitset of
its conversations that have this turn there. Walking down from all conversations, a
node's bitset intersected with the postings of the next position gives its children,
their sizes, and the conversations that end there.

The same node turns up in many shards. Its key, a hash of the turns that lead to it,
brings the shards' counts together. What is summed over subtrees needs no walk over
the whole trie: each node counts in the shard of its smallest conversation, and all
nodes above it lie in that shard too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.llm.tables import partitions, stored

#: A shard is closed after so many conversations or turns; bounds a task's memory.
SHARD_CONVERSATIONS, SHARD_TURNS = 4_096, 200_000

_ROOT = b"\0" * 16
_NODES = {
    "shard": pa.int64(), "place": pa.int64(), "key": pa.binary(), "depth": pa.int64(), "n": pa.int64(),
    "first": pa.int64(), "chars": pa.int64(), "n_ends": pa.int64(), "ends": pa.string(),
}
_PLACED = {
    "key": pa.binary(), "first": pa.int64(), "conv_id": pa.int64(), "depth": pa.int64(), "parent_conv_id": pa.int64(),
    "n_convs": pa.int64(), "children": pa.int64(), "leaves": pa.int64(), "saved": pa.int64(), "ends": pa.string(),
}
_RESULT = {
    "conv_id": pa.int64(), "depth": pa.int64(), "parent_conv_id": pa.int64(), "n_convs": pa.int64(),
    "n_children": pa.int64(), "n_leaves": pa.int64(), "saved_tokens": pa.int64(), "ends_sha256": pa.string(),
}
#: Rows that a task hands back at a time.
_ROWS = 5_000


def _schema(fields: dict[str, pa.DataType]) -> str:
    names = {pa.int64(): "long", pa.binary(): "binary", pa.string(): "string"}
    return ", ".join(f"{name} {names[kind]}" for name, kind in fields.items())


def _batches(rows: Iterator[tuple], fields: dict[str, pa.DataType]) -> Iterator[pa.RecordBatch]:
    held = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), fields.values())], list(fields))

    for row in rows:
        held.append(row)
        if len(held) == _ROWS:
            yield batch()
            held.clear()
    if held:
        yield batch()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _bits(bits: int) -> Iterator[int]:
    while bits:
        low = bits & -bits
        yield low.bit_length() - 1
        bits ^= low


def _below(key: bytes, turn: bytes) -> bytes:
    return hashlib.blake2b(key + turn, digest_size=16).digest()


def shard_nodes(convs: list[tuple[int, list[tuple[bytes, int]]]]) -> Iterator[tuple]:
    """The trie of some conversations in ascending order of their ids: key, depth,
    size, smallest conversation, characters of the last turn, number and ids of the
    conversations that end there. A node stands before all nodes below it.

    convs: id and turns, each a digest and its characters."""
    postings: dict[tuple[int, bytes], int] = {}
    ended: dict[int, int] = {}
    for i, (_, turns) in enumerate(convs):
        for at, (turn, _) in enumerate(turns):
            postings[at, turn] = postings.get((at, turn), 0) | 1 << i
        ended[len(turns)] = ended.get(len(turns), 0) | 1 << i
    open_nodes = [((1 << len(convs)) - 1, _ROOT, 0, 0)]
    while open_nodes:
        members, key, depth, chars = open_nodes.pop()
        ends = members & ended.get(depth, 0)
        first = (members & -members).bit_length() - 1
        ids = ",".join(str(convs[i][0]) for i in _bits(ends)) if ends else None
        yield key, depth, members.bit_count(), convs[first][0], chars, ends.bit_count(), ids
        rest = members ^ ends
        while rest:
            turn, size = convs[(rest & -rest).bit_length() - 1][1][depth]
            child = members & postings[depth, turn]
            open_nodes.append((child, _below(key, turn), depth + 1, size))
            rest &= ~child


def _sharded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shards' nodes from turns in order: conv_id, digest and characters, after a
    row without a digest for each conversation."""

    def nodes() -> Iterator[tuple]:
        shard, held, turns = TaskContext.get().partitionId() << 32, [], 0
        chain = None  # key, depth and conversation that is too long to be held
        for conv, turn, chars in _rows(batches):
            if turn is None:
                if chain:
                    yield from chain_end(shard, chain)
                    shard, chain = shard + 1, None
                if len(held) >= SHARD_CONVERSATIONS or turns >= SHARD_TURNS:
                    yield from numbered_nodes(shard, held)
                    shard, held, turns = shard + 1, [], 0
                held.append((conv, []))
            elif chain:
                yield (shard, chain[1], *chain[:2], 1, conv, chain[2], 0, None)
                chain = (_below(chain[0], turn), chain[1] + 1, chars, conv)
            else:
                held[-1][1].append((turn, chars))
                turns += 1
                if len(held[-1][1]) >= SHARD_TURNS:
                    # Alone in its shard, a conversation is a chain of nodes that needn't be held.
                    own = held.pop()[1]
                    if held:
                        yield from numbered_nodes(shard, held)
                        shard += 1
                    chain = (_ROOT, 0, 0, conv)
                    for t, size in own:
                        yield (shard, chain[1], *chain[:2], 1, conv, chain[2], 0, None)
                        chain = (_below(chain[0], t), chain[1] + 1, size, conv)
                    held, turns = [], 0
        if chain:
            yield from chain_end(shard, chain)
        elif held:
            yield from numbered_nodes(shard, held)

    def numbered_nodes(shard: int, convs: list) -> Iterator[tuple]:
        return ((shard, place, *node) for place, node in enumerate(shard_nodes(convs)))

    def chain_end(shard: int, chain: tuple) -> Iterator[tuple]:
        key, depth, chars, conv = chain
        yield shard, depth, key, depth, 1, conv, chars, 1, str(conv)

    return _batches(nodes(), _NODES)


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over the subtrees of each shard, from its last node to its first: a node
    comes after all nodes below it, which wait for it by depth."""

    def placed() -> Iterator[tuple]:
        waiting: dict[int, list] = {}
        sums: dict[int, list[int]] = {}
        for _, key, depth, first, chars, ends, n_convs, n_ends, conv in _rows(batches):
            for child in waiting.pop(depth + 1, ()):
                yield (*child[:4], conv, *child[5:])
            children, leaves, saved = sums.pop(depth + 1, (0, 0, 0))
            own = first == conv
            if own:
                leaves += n_convs == n_ends
                saved += (n_convs - 1) * chars
            node = (key, first, conv, depth, None, n_convs, children, leaves, saved, ends)
            if depth:
                waiting.setdefault(depth, []).append(node)
                above = sums.setdefault(depth, [0, 0, 0])
                above[0] += own
                above[1] += leaves
                above[2] += saved
            else:
                yield node

    return _batches(placed(), _PLACED)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per node from its shards, which follow each other in order."""

    def nodes() -> Iterator[tuple]:
        last, row, digest = None, None, None
        for key, _, conv, depth, parent, n_convs, children, leaves, saved, ends in _rows(batches):
            if key != last:
                if row:
                    yield (*row, digest.hexdigest())
                last, row, digest, comma = key, [conv, depth, parent, n_convs, 0, 0, 0], hashlib.sha256(), ""
            row[4] += children
            row[5] += leaves
            row[6] += saved
            if ends is not None:
                digest.update((comma + ends).encode())
                comma = ","
        if row:
            yield (*row, digest.hexdigest())

    return _batches(nodes(), _RESULT)


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row per node of the trie: conv_id, its smallest conversation; depth;
    parent_conv_id, that of the node above (null for the root); n_convs;
    n_children; n_leaves, the childless nodes of its subtree; saved_tokens, the
    characters that its subtree holds once instead of once for each conversation;
    ends_sha256, over the ascending ids of the conversations that end there.

    turns: conv_id, at (any columns that order a conversation's turns), role and
    text. Null roles and texts are empty. A row with a null `at` is no turn, but
    makes its conversation a member of the root. Rows without a conv_id are left
    out. An empty table gives no rows, as there is no conversation to start with."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256))
    known = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), "at", "role", "text")
    real = known.where("at IS NOT NULL").select("conv_id", "at", digest.alias("turn"), F.char_length(text).cast("long").alias("chars"))
    starts = known.select("conv_id").distinct().select(
        "conv_id", F.lit(None).cast(known.schema["at"].dataType).alias("at"), F.lit(None).cast("binary").alias("turn"), F.lit(0).cast("long").alias("chars")
    )
    ordered = (
        real.unionByName(starts).repartitionByRange(partitions(turns.sparkSession), "conv_id")
        .sortWithinPartitions("conv_id", F.col("at").asc_nulls_first())
    )
    shards = stored(ordered.select("conv_id", "turn", "chars").mapInArrow(_sharded, _schema(_NODES)), "trie-shards")
    # A node has at most one row in each shard.
    node = Window.partitionBy("key")
    whole = shards.select(
        "*", F.sum("n").over(node).alias("n_convs"), F.sum("n_ends").over(node).alias("all_ends"), F.min("first").over(node).alias("conv_id")
    )
    summed = (
        whole.repartition("shard").sortWithinPartitions("shard", F.desc("place"))
        .select("shard", "key", "depth", "first", "chars", "ends", "n_convs", "all_ends", "conv_id")
        .mapInArrow(_summed, _schema(_PLACED))
    )
    return summed.repartition("key").sortWithinPartitions("key", "first").mapInArrow(_merged, _schema(_RESULT))
