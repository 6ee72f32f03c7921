"""Token counts that follow edits of a text without encoding it again.

The pre-tokens of a text are the leaves of a segment tree of token counts. An
edit re-encodes the pre-tokens it touches and their neighbours, up to where the
split falls in with the old one again; then only the sums above those leaves
change.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import mapped
from tillroll.llm.tokens import PRE_TOKENS, text_encoder

_SPLIT = regex.compile(PRE_TOKENS)
#: Pre-tokens whose counts a worker process remembers.
REMEMBERED = 300_000

#: A replacement: from where to where (in characters) and by what.
Edit = tuple[int, int, str]


@lru_cache(maxsize=2)
def piece_counter(tokenizer_file: str) -> Callable[[str], int]:
    """Counts the tokens of one pre-token."""
    encoder = text_encoder(tokenizer_file)
    return lru_cache(maxsize=REMEMBERED)(lambda piece: len(encoder.ids(piece)))


class CountTree:
    """The token count of a text, kept up to date under edits."""

    def __init__(self, text: str, count: Callable[[str], int]):
        self.text, self._count = text, count
        pieces = _SPLIT.findall(text)
        self._ends = np.cumsum([len(p) for p in pieces], dtype=np.int64)
        self._build([count(p) for p in pieces])

    def _build(self, leaves: Sequence[int]) -> None:
        """Levels of sums, from the leaves up; each node adds two below it."""
        level = np.array(leaves, np.int64)
        self._levels = [level]
        while len(level) > 1:
            level = np.add.reduceat(level, np.arange(0, len(level), 2))
            self._levels.append(level)

    @property
    def total(self) -> int:
        return int(self._levels[-1][0]) if len(self._levels[-1]) else 0

    def edit(self, start: int, end: int, new: str) -> int:
        """Replaces text[start:end] by new. Returns the characters encoded."""
        ends, shift, after = self._ends, len(new) - (end - start), start + len(new)
        # Where a pre-token ends can depend on the two characters that follow.
        first = int(np.searchsorted(ends, start - 2, "right"))
        begin = int(ends[first - 1]) if first else 0
        self.text = self.text[:start] + new + self.text[end:]
        counts, new_ends, last = [], [begin], len(ends)
        for match in _SPLIT.finditer(self.text, begin):
            if match.start() >= after:
                # From an old boundary on, the rest splits as it did before.
                same = int(np.searchsorted(ends, match.start() - shift, "right"))
                if match.start() == shift or (same and ends[same - 1] == match.start() - shift):
                    last = same
                    break
            counts.append(self._count(match.group()))
            new_ends.append(match.end())
        self._ends = np.concatenate([ends[:first], new_ends[1:], ends[last:] + shift]).astype(np.int64)
        if len(counts) == last - first:
            self._update(first, counts)
        else:
            leaves = self._levels[0]
            self._build(np.concatenate([leaves[:first], counts, leaves[last:]]))
        return new_ends[-1] - begin

    def _update(self, first: int, counts: list[int]) -> None:
        """New counts for some leaves, and for the sums above them alone."""
        if not counts:
            return
        last = first + len(counts)
        self._levels[0][first:last] = counts
        for below, level in zip(self._levels, self._levels[1:]):
            first, last = first // 2, (last + 1) // 2
            part = below[2 * first : 2 * last]
            level[first:last] = np.add.reduceat(part, np.arange(0, len(part), 2))


def repeated_lines(text: str) -> list[Edit]:
    """Edits that remove each line with text that repeats an earlier one."""
    edits, seen, at = [], set(), 0
    for line in text.splitlines(keepends=True):
        bare = line.strip()
        if bare and bare in seen:
            edits.append((at, at + len(line), ""))
        seen.add(bare)
        at += len(line)
    return edits


def counted(docs: DataFrame, tokenizer_file: str, edits: Callable[[str], list[Edit]] = repeated_lines, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of docs: doc_id, n_tokens, n_edits, n_tokens_edited (the count
    after the edits) and n_chars_encoded (what the edits made it encode again).

    edits gives the replacements for a text, by places in the text as it is,
    in rising order and apart from each other. A null text counts as empty."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_counter(tokenizer_file)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                tree = CountTree(text.as_py() or "", pieces)
                before, changes = tree.total, edits(tree.text)
                encoded = sum(tree.edit(*change) for change in reversed(changes))
                rows.append((before, len(changes), tree.total, encoded))
            columns = [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [()] * 4)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    names = ["doc_id", "n_tokens", "n_edits", "n_tokens_edited", "n_chars_encoded"]
    return mapped(docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col), count, ", ".join(f"{n} long" for n in names)
    )
