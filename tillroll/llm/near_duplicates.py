"""Near-duplicate documents by an exact n-gram Jaccard join.

Two documents are linked when their sets of five-word shingles are similar
enough, and linked documents form components. The join is a rare-first prefix
filter:

1. Every shingle's document frequency is counted. Shingles of one document
   alone can't link it to anything, so only shared ones are kept, and only
   documents that consist of them for the most part can have a partner.
2. Ordered from the rarest shingle on, similar sets must meet in a short prefix.
   Documents are joined on those prefix shingles. Lengths, positions in the
   prefix and how the rest of the sets spread (suffix filter) rule out most
   pairs before the sets of the others are compared, once per pair.
3. This is done twice. First every prefix shingle links its documents to one
   hub. Then only documents still in different components are paired, so a
   group of many near copies doesn't produce all its pairs.
4. To count links, the sets of each component are compared with each other, in
   blocks, so that a large component spreads over many tasks.

Sets are identified by 64-bit hashes, so equal sets are one from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.tables import mapped, partitions, stored

WORDS = 5
#: Two sets are linked from this similarity on, in percent.
SIMILAR = 80
#: Shingles that a task holds before it passes them on; bounds its memory.
HELD = 1_500_000
#: Sets of a component that are compared in one task with as many others.
BLOCK = 1_000
#: Entries of the tables that a task compares sets in; bounds its memory.
ENTRIES = 4_000_000
#: Parts of the hash space in which the suffix filter compares two sets.
SPREAD = 8

_ODD = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    """64-bit hashes of words, remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


@lru_cache(maxsize=1)
def _word_hashes() -> _WordHashes:
    return _WordHashes()


def shingle_set(text: str | None) -> np.ndarray:
    """The hashes of a text's distinct shingles, in order. Words are runs of
    characters other than ASCII white space, with A-Z in lower case. A text of
    fewer than five words is one shingle; one without words has none."""
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(_word_hashes().__getitem__, words), np.uint64, len(words))
    width = min(WORDS, len(words))
    if not width:
        return hashes
    count = len(words) - width + 1
    mixed = np.full(count, width, np.uint64)
    for k in range(width):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _ODD + hashes[k : k + count]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _ODD
    return np.unique(mixed ^ (mixed >> np.uint64(29)))


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit hash of a set."""
    return int(np.frombuffer(xxhash.xxh3_64_digest(shingles.tobytes()), ">i8")[0])


def shingle_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of docs: doc_id, n_shingles and set_id."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py()) for t in batch.column(1)]
            sizes, ids = pa.array([len(s) for s in sets], pa.int64()), pa.array([set_id(s) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, ids], ["doc_id", "n_shingles", "set_id"])

    return mapped(docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col), count, "doc_id long, n_shingles long, set_id long"
    )


def _planes(values: np.ndarray) -> bytes:
    """Integers byte by byte, all lowest bytes first, which compresses well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _from_planes(data: bytes, kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def shared_shingles(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The shingles that two or more different sets have: set_id, token.

    A token orders shingles from the rarest on: its upper 15 bits are the
    document frequency (at most 32,767 there), its lower 48 bits the hash."""
    ranges = partitions(docs.sparkSession)

    def posted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        sets, ids, held = [], [], 0
        for batch in batches:
            for text in batch.column(0):
                shingles = shingle_set(text.as_py())
                name = set_id(shingles)
                if len(shingles) and name not in seen:
                    seen.add(name)
                    sets.append(shingles >> np.uint64(16))
                    ids.append(name)
                    held += len(shingles)
                if held >= HELD:
                    yield _postings(sets, ids, ranges)
                    seen.clear()
                    sets, ids, held = [], [], 0
        if sets:
            yield _postings(sets, ids, ranges)

    def frequent(table: pa.Table) -> pa.Table:
        keys, sets = [], []
        for row in table.to_pylist():
            keys.append(np.cumsum(_from_planes(row["gaps"], "<u8")))
            sets.append(np.array(row["sets"], np.int64)[_from_planes(row["at"], "<u4")])
        keys, sets = np.concatenate(keys), np.concatenate(sets)
        order = np.lexsort((sets, keys))
        keys, sets = keys[order], sets[order]
        fresh = np.ones(len(keys), bool)
        fresh[1:] = (keys[1:] != keys[:-1]) | (sets[1:] != sets[:-1])
        keys, sets = keys[fresh], sets[fresh]
        begins = np.flatnonzero(np.diff(keys, prepend=keys[0] - np.uint64(1)))
        sizes = np.diff(begins, append=len(keys))
        df = np.repeat(sizes, sizes)
        tokens = (np.minimum(df, 32_767) << 48) | keys.astype(np.int64)
        return pa.table({"set_id": sets[df > 1], "token": tokens[df > 1]})

    return (
        mapped(docs.select(text_col), posted, "part int, gaps binary, at binary, sets array<long>")
        .groupBy("part").applyInArrow(frequent, "set_id long, token long")
    )


def _postings(sets: list[np.ndarray], ids: list[int], ranges: int) -> pa.RecordBatch:
    """The shingles of many sets, ordered by hash and cut into ranges: gaps
    between neighbours, and which of the range's sets each belongs to."""
    keys = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets), dtype=np.uint32), [len(s) for s in sets])
    order = np.argsort(keys, kind="stable")
    keys, owner = keys[order], owner[order]
    cuts = np.searchsorted(keys, [np.uint64((k << 48) // ranges) for k in range(1, ranges)]).tolist()
    names, rows = np.array(ids), []
    for part, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(keys)])):
        if b > a:
            used, at = np.unique(owner[a:b], return_inverse=True)
            gaps = np.diff(keys[a:b], prepend=np.uint64(0))
            rows.append((part, _planes(gaps), _planes(at.astype("<u4")), names[used]))
    types = [pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int64())]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["part", "gaps", "at", "sets"])


def _may_link(a: str, b: str) -> Column:
    """Whether two prefix entries of different sets can belong to a link: the
    length, positional and suffix filters."""
    col = lambda side, name: F.col(f"{side}.{name}")
    both = col(a, "n") + col(b, "n")
    # 100 * common >= SIMILAR * (both - common), for whole numbers
    common = F.ceil(both * SIMILAR / (100 + SIMILAR) - 1e-9)
    length = (100 * col(a, "n") >= SIMILAR * col(b, "n")) & (100 * col(b, "n") >= SIMILAR * col(a, "n"))
    after = 1 + F.least(col(a, "n") - col(a, "pos") - 1, col(b, "n") - col(b, "pos") - 1)
    apart = col(a, "own") + col(b, "own")
    for k in range(SPREAD):
        apart = apart + F.abs(col(a, f"s{k}") - col(b, f"s{k}"))
    return length & (after >= common) & (apart <= both - 2 * common)


def sets_to_compare(counts: DataFrame, shared: DataFrame) -> DataFrame:
    """The sets that consist of shared shingles for the most part: set_id,
    tokens (see shared_shingles), n (all its shingles) and copies (documents).

    counts: set_id and n_shingles per document, shared: see shared_shingles."""
    sizes = counts.where("n_shingles > 0").groupBy("set_id").agg(F.max("n_shingles").alias("n"), F.count(F.lit(1)).alias("copies"))
    sets = (
        shared.groupBy("set_id").agg(F.sort_array(F.collect_list("token")).alias("tokens"))
        .join(sizes, "set_id").where(100 * F.size("tokens") >= SIMILAR * F.col("n"))
    )
    return stored(sets, "shingle-sets")


def linked_sets(sets: DataFrame) -> DataFrame:
    """Links that connect every component of similar sets: a, b (set ids).

    sets: see sets_to_compare. Not every link inside a component is listed, but
    no component falls apart."""
    tokens = F.col("tokens")
    spread = {f"s{k}": F.expr(f"size(filter(tokens, t -> pmod(t, {SPREAD}) = {k}))") for k in range(SPREAD)}
    own = F.col("n") - F.size(tokens)
    prefix = F.col("n") - F.ceil(F.col("n") * SIMILAR / 100 - 1e-9) + 1 - own
    entries = stored(
        sets.withColumns({"own": own, **spread})
        .select("set_id", "n", "own", *spread, F.posexplode(F.slice(tokens, F.lit(1), prefix.cast("int"))).alias("pos", "token"))
        .withColumn("pos", F.col("pos") + F.col("own")),
        "prefixes",
    )

    # The document with the fewest shingles of its own is nearest to what the others share.
    hubs = entries.groupBy("token").agg(
        F.min(F.struct("own", "set_id", "n", "pos", *spread)).alias("hub"), F.count(F.lit(1)).alias("_n")
    ).where("_n > 1").select("token", "hub.*")
    pairs = (
        entries.alias("x").join(hubs.alias("y"), "token")
        .where((F.col("x.set_id") != F.col("y.set_id")) & _may_link("x", "y"))
    )
    first = _verified(pairs, sets)

    together = components(first).withColumnRenamed("node", "set_id")
    placed = entries.join(together, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    placed = stored(placed, "placed-prefixes")
    parts = placed.groupBy("token", "component").agg(F.count(F.lit(1)).alias("_n"))
    # Of two documents in different components, one at least is outside the token's largest.
    largest = (
        parts.groupBy("token").agg(F.max_by("component", F.struct("_n", "component")).alias("_largest"), F.count(F.lit(1)).alias("_parts"))
        .where("_parts > 1").drop("_parts")
    )
    open_entries = placed.join(largest, "token")
    pairs = (
        open_entries.where("component != _largest").alias("x").join(open_entries.alias("y"), "token")
        .where((F.col("x.component") != F.col("y.component")) & _may_link("x", "y"))
    )
    return first.unionByName(_verified(pairs, sets))


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The distinct pairs whose whole sets are similar enough."""
    ids = [F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")]
    left = sets.select(F.col("set_id").alias("a"), F.col("tokens").alias("_ta"), F.col("n").alias("_na"))
    right = sets.select(F.col("set_id").alias("b"), F.col("tokens").alias("_tb"), F.col("n").alias("_nb"))
    common = F.size(F.array_intersect("_ta", "_tb"))
    links = (
        pairs.select(*ids).distinct().join(left, "a").join(right, "b")
        .where(100 * common >= SIMILAR * (F.col("_na") + F.col("_nb") - common))
    )
    return stored(links.select("a", "b"), "links")


def link_counts(sets: DataFrame, together: DataFrame, block: int = BLOCK) -> DataFrame:
    """set_id and links, the documents of other sets that each set links to.

    sets: see sets_to_compare, together: the set_id and component of all linked
    sets. A component is dealt into blocks of about `block` sets, and every two
    blocks meet in one cell. All pairs are compared, each in one cell."""
    members = sets.join(together, "set_id")
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / block, F.sum("n") / HELD)).alias("_blocks")
    large = members.groupBy("component").agg(blocks).where("_blocks > 1")
    count = F.coalesce("_blocks", F.lit(1))
    cells = (
        members.join(F.broadcast(large), "component", "left")
        .withColumn("_own", F.pmod(F.xxhash64("set_id"), count))
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), count - 1)))
        .select("component", F.least("_own", "_other").alias("_a"), F.greatest("_own", "_other").alias("_b"), "_own", "set_id", "n", "copies", "tokens")
        .repartition("component", "_a", "_b").sortWithinPartitions("component", "_a", "_b")
    )

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, cell = [], None
        for batch in batches:
            keys = list(zip(*(batch.column(k).to_pylist() for k in range(3))))
            starts = [k for k, key in enumerate(keys) if not k or key != keys[k - 1]]
            done = []
            for start, end in zip(starts, [*starts[1:], len(keys)]):
                if held and keys[start] != cell:
                    done.append(_cell_links(held))
                    held = []
                held.append(batch.slice(start, end - start))
                cell = keys[start]
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*done)], ["set_id", "links"])
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in _cell_links(held)], ["set_id", "links"])

    return mapped(cells, counted, "set_id long, links long").groupBy("set_id").agg(F.sum("links").alias("links"))


def _cell_links(parts: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """The sets of a cell and how many documents of its other block each links
    to, or of its own block where a block meets itself."""
    a, b = parts[0].column(1)[0].as_py(), parts[0].column(2)[0].as_py()
    own, ids, n, copies = (np.concatenate([p.column(k).to_numpy() for p in parts]) for k in range(3, 7))
    tokens = np.concatenate([p.column(7).flatten().to_numpy() for p in parts])
    sizes = np.concatenate([p.column(7).value_lengths().to_numpy() for p in parts])
    left, right = np.flatnonzero(own == a), np.flatnonzero(own == b)

    _, codes, times = np.unique(tokens, return_inverse=True, return_counts=True)
    met = times > 1
    rows, codes = np.repeat(np.arange(len(ids)), sizes)[met[codes]], (np.cumsum(met) - 1)[codes[met[codes]]]
    common, width = np.zeros((len(left), len(right)), np.float32), max(1, ENTRIES // len(ids))
    for start in range(0, int(met.sum()), width):
        inside = (codes >= start) & (codes < start + width)
        table = np.zeros((len(ids), min(width, int(met.sum()) - start)), np.float32)
        table[rows[inside], codes[inside] - start] = 1
        common += table[left] @ table[right].T
    linked = 100 * common.astype(np.int64) >= SIMILAR * (n[left][:, None] + n[right] - common.astype(np.int64))

    links = np.zeros(len(ids), np.int64)
    if a == b:
        np.fill_diagonal(linked, False)
    else:
        links[right] = copies[left] @ linked
    links[left] = linked @ copies[right]
    return ids, links


def _components(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """shingle_counts with component_id; sets_to_compare; and the set_id and
    component of all linked sets."""
    counts = stored(shingle_counts(docs, id_col, text_col), "shingle-counts")
    sets = sets_to_compare(counts, shared_shingles(docs, text_col))
    together = components(linked_sets(sets)).withColumnRenamed("node", "set_id")
    first = counts.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("_first"))
    placed = first.join(together, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = placed.groupBy("component").agg(F.min("_first").alias("component_id"))
    named = placed.join(smallest, "component").select("set_id", "component_id")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return counts.join(named, "set_id", "left").withColumn("component_id", component), sets, together


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of docs: doc_id, n_shingles, n_links, the number of other
    documents that are similar enough, and component_id, the smallest doc_id
    that links lead to, its own included.

    A text without words has no shingles and links with nothing, so it is its
    own component. Ids are taken to be unique; repeated rows get a row each."""
    found, sets, together = _components(docs, id_col, text_col)
    copies = found.where("n_shingles > 0").groupBy("set_id").agg((F.count(F.lit(1)) - 1).alias("_copies"))
    links = copies.join(link_counts(sets, together), "set_id", "left").select(
        "set_id", (F.col("_copies") + F.coalesce("links", F.lit(0))).alias("n_links")
    ).where("n_links > 0")
    return found.join(links, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id"
    )


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of docs that stay when each component keeps its smallest id."""
    found, _, _ = _components(docs, id_col, text_col)
    dropped = found.where("doc_id != component_id").select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, F.col(id_col) == F.col("_dropped"), "left_anti")
