"""Near-duplicate documents by chosen paths through trees of minwise tokens.

Each document's set of shingles has a sketch: its smallest shingles under many hash
functions. A tree starts with all sets in one node. A node chooses a few functions,
and its sets move on to the children named by their smallest shingles there. Similar
sets agree on most functions, so they stay together along some path. How many
functions a node chooses makes up for the paths on which a similar pair parts, so the
chance to meet falls slowly with depth. A node is compared and done once few of its
sets lie outside its largest component. Independent trees repeat this, until a pair
at the threshold is missed by all of them with a chance of about one in a thousand.

Bits of the sketches rule out most pairs of a node; the whole sets confirm the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.near_duplicates import set_id, shingle_set
from tillroll.llm.tables import mapped, stored

#: Two sets are linked from this similarity on, in percent.
SIMILAR = 85
#: Independent trees.
TREES = 8
#: A node is compared when so many sets or fewer lie outside its largest component.
SMALL = 32
#: Functions that a set must agree on at the first step and at each one below it.
FIRST, STEP = 3, 8
#: Minwise functions of a sketch, and how many of them trees can choose.
FUNCTIONS, CHOICES = 256, 64
#: Pairs whose sketches differ in more bits are ruled out. At the threshold, 19 bits
#: differ on average, with a standard deviation of 4.2.
APART = 40

#: Ids of documents, 16 bytes each, that are sent to all tasks. For more, the texts of
#: all documents are shuffled to them.
SENT = 1_000_000
#: Pairs whose whole sets are compared in one task at a time; bounds its memory.
PAIRS = 2_000

_ODD = (np.random.default_rng(11).integers(0, 2**31, FUNCTIONS, np.uint32) * 2 + 1).astype(np.uint32)
_BITS = [f"b{k}" for k in range(FUNCTIONS // 64)]


def sketch(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest shingle under each function, scrambled: those that trees choose
    from, and one bit of each, as 64-bit integers."""
    keys, least = (shingles >> np.uint64(32)).astype(np.uint32), np.full(FUNCTIONS, 2**32 - 1, np.uint32)
    for start in range(0, len(keys), 256):
        least = np.minimum(least, (keys[start : start + 256, None] * _ODD).min(axis=0))
    mixed = (least ^ (least >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    mixed = (mixed ^ (mixed >> np.uint32(12))) * np.uint32(0x297A2D39)
    return mixed[:CHOICES].astype("<i4"), np.packbits(mixed >> np.uint32(31)).view("<i8")


def sketched(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of docs: doc_id, n (distinct shingles), set_id, and of the sketch least
    and the bits."""
    names = ["doc_id", "n", "set_id", "least", *_BITS]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py()) for text in batch.column(1)]
            sketches = [sketch(s) for s in sets]
            bits = np.array([b for _, b in sketches]).reshape(-1, len(_BITS))
            least = pa.array([least for least, _ in sketches], pa.list_(pa.int32()))
            numbers = [pa.array([f(s) for s in sets], pa.int64()) for f in (len, set_id)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *numbers, least, *(pa.array(b) for b in bits.T)], names)

    bits = ", ".join(f"{b} long" for b in _BITS)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col)
    return mapped(rows, read, f"doc_id long, n long, set_id long, least array<int>, {bits}")


def _children(node: Column, steps: int) -> Column:
    """The nodes below `node` that a set moves on to, by its column `least`.

    Each child stands for `steps` functions that the node chose. There are as many
    children as a pair at the threshold needs to share one of them on average: a
    whole number, and one more for some nodes."""
    wanted = (100 / SIMILAR) ** steps
    more = F.pmod(F.xxhash64(node, F.lit("more")), F.lit(1000)) < int(1000 * (wanted % 1))
    count = F.lit(int(wanted)) + more.cast("int")
    value = lambda i, k: F.element_at("least", (F.pmod(F.xxhash64(node, i, F.lit(k)), F.lit(CHOICES)) + 1).cast("int"))
    return F.transform(F.sequence(F.lit(1), count), lambda i: F.xxhash64(node, i, *[value(i, k) for k in range(steps)]))


def linked_sets(sets: DataFrame, texts: DataFrame) -> DataFrame:
    """set_id and component (its smallest set_id) of all sets that are similar to another.

    sets: doc_id, set_id, n, least and the bits, a row for each distinct set. texts:
    doc_id and text of all documents."""
    brief = sets.select("set_id", "n", *_BITS)
    trees = F.explode(F.sequence(F.lit(1), F.lit(TREES))).alias("tree")
    nodes = sets.select("set_id", "least", trees).select("set_id", F.explode(_children(F.col("tree"), FIRST)).alias("node"))
    links, round_ = brief.select(F.col("set_id").alias("a"), F.col("set_id").alias("b")).limit(0), 0
    together = brief.select("set_id", F.col("set_id").alias("component")).limit(0)
    while True:
        round_ += 1
        # Sets that are alone in their node have met all they could there.
        shared = nodes.groupBy("node").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
        nodes = stored(_placed(nodes.join(shared, "node").join(brief, "set_id"), together), "path-nodes")
        if nodes.isEmpty():
            return _joined(together, links)
        # A node's sets are compared with one of them first, at best the text that the
        # others are copies of. This joins close copies, which stay together on all
        # paths, before their pairs are looked at. The order in which sets are preferred
        # is the same in all nodes, so that such pairs recur.
        side = lambda name: F.struct("set_id", "n", "component", *_BITS).alias(name)
        if round_ == 1:
            usual = _usual(nodes, sets)
        hub = F.max_by(side("hub"), F.struct(F.coalesce("usual", F.lit(0)) if round_ == 1 else F.lit(0), F.xxhash64(F.lit(round_), "set_id")))
        hubs = nodes.join(usual, "set_id", "left").groupBy("node").agg(hub.alias("y"))
        pairs = nodes.select("node", side("x")).join(hubs, "node").where("x.component != y.component")
        together = _joined(together, links.unionByName(_confirmed(pairs, sets, texts)))

        placed = _placed(nodes.drop("component"), together)
        parts = placed.groupBy("node", "component").agg(F.count(F.lit(1)).alias("_n"))
        largest = parts.groupBy("node").agg(
            F.max_by("component", F.struct("_n", "component")).alias("_largest"), (F.sum("_n") - F.max("_n")).alias("_outside")
        ).where("_outside > 0")
        placed = stored(placed.join(largest, "node"), "path-nodes")
        # Of two sets in different components, one at least lies outside the largest.
        small = placed.where(F.col("_outside") <= SMALL)
        pairs = small.where("component != _largest").select("node", side("x")).join(small.select("node", side("y")), "node")
        links = _confirmed(pairs.where("x.component != y.component"), sets, texts)

        large = placed.where(F.col("_outside") > SMALL).select("node", "set_id").join(sets.select("set_id", "least"), "set_id")
        nodes = large.select("set_id", F.explode(_children(F.col("node"), STEP)).alias("node"))


def _joined(together: DataFrame, links: DataFrame) -> DataFrame:
    """The components in together (set_id, component) once links connect them."""
    if links.isEmpty():
        return together
    known = together.select(F.col("set_id").alias("a"), F.col("component").alias("b"))
    return components(links.unionByName(known)).withColumnRenamed("node", "set_id")


def _usual(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """set_id and usual: how often other sets of large nodes have the same smallest
    shingles. In a group of copies it is highest for the text that they come from."""
    large = nodes.groupBy("node").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > SMALL).select("node")
    some = stored(nodes.join(large, "node").select("set_id").distinct(), "sets-of-large-nodes")
    values = sets.select("set_id", "least").join(some, "set_id").select("set_id", F.posexplode("least").alias("i", "value"))
    # Few shingles are the smallest of so many sets, so the sets needn't be shuffled to them.
    counts = stored(values.groupBy("i", "value").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > SMALL), "usual-shingles")
    return stored(values.join(counts, ["i", "value"]).groupBy("set_id").agg(F.sum("_n").alias("usual")), "usual-sets")


def _placed(rows: DataFrame, together: DataFrame) -> DataFrame:
    """rows with the component of their set_id, which alone is its own."""
    return rows.join(together, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))


def _confirmed(pairs: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """The distinct pairs (structs x and y of a node) whose whole sets are similar enough.

    Pairs of a node are compared in the same task where possible, so that a text is
    sent there once and not for each of its pairs."""
    apart = sum((F.bit_count(F.col(f"x.{b}").bitwiseXOR(F.col(f"y.{b}"))) for b in _BITS), F.lit(0))
    sizes = (100 * F.col("x.n") >= SIMILAR * F.col("y.n")) & (100 * F.col("y.n") >= SIMILAR * F.col("x.n"))
    likely = pairs.where((F.col("x.set_id") != F.col("y.set_id")) & sizes & (apart <= APART))
    a, b = F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")
    ids = stored(likely.groupBy(a, b).agg(F.min("node").alias("node")), "likely-pairs")
    # A node with many pairs is dealt to several groups, and small ones share one.
    shares = ids.groupBy("node").agg(F.ceil(F.count(F.lit(1)) / PAIRS).alias("_shares")).where("_shares > 1")
    share = F.pmod(F.xxhash64("a"), F.coalesce("_shares", F.lit(1)))
    groups = F.lit(1 + ids.count() // PAIRS)
    dealt = ids.join(shares, "node", "left").select(F.pmod(F.xxhash64("node", share), groups).alias("group"), "a", "b")
    # The whole set of each is made from the document that stands for its copies.
    named = dealt.select("group", F.explode(F.array("a", "b")).alias("set_id")).distinct().join(sets.select("set_id", "doc_id"), "set_id")
    named = stored(named.select("group", "doc_id"), "named-sets")
    if named.count() <= SENT:
        named = F.broadcast(named)
    whole = texts.join(named, "doc_id").select("group", "text")

    def compare(pairs: pa.Table, texts: pa.Table) -> pa.Table:
        sets = {set_id(s): s for s in (shingle_set(text.as_py()) for text in texts["text"])}
        similar = []
        for a, b in zip(pairs["a"].to_pylist(), pairs["b"].to_pylist()):
            if a in sets and b in sets:
                common = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                if 100 * common >= SIMILAR * (len(sets[a]) + len(sets[b]) - common):
                    similar.append((a, b))
        return pa.table([pa.array(ids, pa.int64()) for ids in (list(zip(*similar)) or [[], []])], ["a", "b"])

    return stored(dealt.groupBy("group").cogroup(whole.groupBy("group")).applyInArrow(compare, "a long, b long"), "links")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of docs: doc_id, n_shingles, component_id, the smallest doc_id that
    links lead to, its own included, and kept, whether that is its own.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case. A text of fewer than five words is one shingle; a null text or one without
    words has none and links with nothing. Ids are taken to be unique; rows that
    repeat one get a row each. Every link is confirmed on whole sets; a link may be
    missed with a small chance, see the module."""
    rows = stored(sketched(docs, id_col, text_col), "sketches")
    # One row stands for all copies of a set: that of the smallest id.
    same = [F.first(name).alias(name) for name in ("n", "least", *_BITS)]
    sets = stored(rows.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), *same), "sets")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    placed = _placed(sets.select("set_id", "doc_id"), linked_sets(sets, texts))
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = placed.drop("doc_id").join(smallest, "component").select("set_id", "component_id")
    component = F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return (
        rows.select("doc_id", "set_id", "n").join(named, "set_id", "left")
        .select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
