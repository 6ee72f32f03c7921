"""The prefix trie against one built in plain Python."""

import hashlib
from collections import defaultdict

from tillroll.llm import conversation_trie
from tillroll.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, at int, role string, text string, n_convs string"


def in_order(rows):
    """The turns of each conversation, without nulls."""
    convs = defaultdict(list)
    for conv, at, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1])):
        convs[conv] += [(role or "", text or "")] if at is not None else []
    return dict(convs)


def trie(convs):
    members = defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    rows = set()

    def walk(node):
        below = [walk(c) for c in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        leaves, saved = sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(convs[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.add((
            min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves, saved,
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
        return leaves, saved

    walk(())
    return rows, len(members)


# Made-up chat turns: shared beginnings, whole repeats, nulls, a conversation without turns.
CHATS = [
    *[(c, t, "user", f"q{c % 3}-{t}") for c in range(40) for t in range(c % 5 + 1)],
    *[(c, t, "user", "same") for c in range(100, 130) for t in range(8)],
    (201, 0, None, None), (202, 0, "", ""), (202, 1, "user", "🙂 two"), (203, None, None, None), (204, 1, "user", "only"),
]


def test_trie_equals_plain_python(spark):
    table = spark.createDataFrame([(*row, "x") for row in [*CHATS, (None, 1, "user", "no id")]], SCHEMA)
    expected, nodes = trie(in_order(CHATS))
    found = prefix_trie(table).collect()
    assert len(found) == nodes and {tuple(r) for r in found} == expected


def test_shards_and_long_conversations_change_nothing(monkeypatch):
    import pyarrow as pa

    class Context:
        @staticmethod
        def get():
            return Context()

        def partitionId(self):
            return 3

    monkeypatch.setattr(conversation_trie, "TaskContext", Context)
    monkeypatch.setattr(conversation_trie, "SHARD_CONVERSATIONS", 7)
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", 6)
    convs = {c: turns for c, turns in sorted(in_order(CHATS).items())}
    rows = []
    for c, turns in convs.items():
        rows += [(c, None, 0), *[(c, repr(t).encode(), len(t[1])) for t in turns]]
    batch = pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), [pa.int64(), pa.binary(), pa.int64()])], list("abc"))
    nodes = [r for b in conversation_trie._sharded(iter([batch])) for r in b.to_pylist()]
    totals = defaultdict(int)
    for r in nodes:
        totals[r["key"]] += r["n"]
    assert len(totals) == trie(convs)[1] and len({r["shard"] for r in nodes}) > 30
    assert sum(r["n_ends"] for r in nodes) == len(convs)
    assert sorted(totals.values())[-1] == len(convs)


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
