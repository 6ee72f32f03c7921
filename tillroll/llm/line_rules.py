"""Quality rules that judge lines first and documents by what is left.

Each line is held against rules for punctuation, navigation and boilerplate.
Lines that fail are removed; a document is rejected when too much of its text
goes with them, or when it is too short or too repetitive to begin with.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import mapped

#: A document needs so many words, and at most this share (in percent) of them
#: may lie in three-word windows that occur more than once.
LEAST_WORDS, MOST_REPEATED = 50, 50
#: The share of a document's word characters that may go with failing lines.
MOST_LOST = 0.3

_SPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"

_SENTENCE_END = regex.compile(r"[\p{Sentence_Terminal}…][\"'”’»)\]]*(?=\s|$)")
_ENDS_SENTENCE = regex.compile(_SENTENCE_END.pattern + r"\s*$")
_STRAY_SYMBOLS = re.compile(r"[#*$%&|<>~^=]")
_SEPARATORS = re.compile(r"[|»›•>·]")
#: Phrases of notices and site furniture, in lower case.
_BOILERPLATE = re.compile(
    r"all rights reserved|licensed under|released under|terms of (use|service)|privacy policy|cookie policy|"
    r"we use cookies|accept cookies|enable javascript|sign up for|subscribe to|powered by|back to top"
)
#: A boilerplate phrase condemns a line of up to so many words, not a paragraph.
_NOTICE_WORDS = 30


def line_fails(line: str) -> str | None:
    """The rule that a line with words fails: `navigation`, `boilerplate` or
    `punctuation`; None if it stays.

    Navigation: every fifth word or more is a separator, and there are three.
    Boilerplate: a short line holds a known notice. Punctuation: a line of five
    words or more has no sentence end, or one after every other word, or a stray
    symbol for every three words."""
    words = len(line.split())
    separators = len(_SEPARATORS.findall(line))
    if separators >= 3 and 5 * separators >= words:
        return "navigation"
    if words <= _NOTICE_WORDS and _BOILERPLATE.search(line.lower()):
        return "boilerplate"
    if words >= 5:
        ends = len(_SENTENCE_END.findall(line))
        if not ends or 2 * ends >= words or 3 * len(_STRAY_SYMBOLS.findall(line)) >= words:
            return "punctuation"
    return None


def sentence_lines(lines: list[str]) -> Iterator[list[str]]:
    """The lines in order, each together with those that continue its sentence.

    A sentence goes on where a line was wrapped: the next word would have made
    it longer than the longest line of its paragraph. That must hold for more
    than half of a paragraph's lines, its last one aside."""
    for filled, block in groupby(lines, lambda line: bool(line.strip())):
        block = list(block)
        if not filled:
            yield from ([line] for line in block)
            continue
        width = max(map(len, block))
        full = [len(a.rstrip()) + 1 + len(b.split(None, 1)[0]) > width for a, b in zip(block, block[1:])]
        wrapped = 2 * sum(full) > len(full)
        together = []
        for line, goes_on in zip(block, [*full, False]):
            together.append(line)
            if not (wrapped and goes_on) or _ENDS_SENTENCE.search(line):
                yield together
                together = []


def judge(text: str | None) -> tuple:
    """The counts, verdicts and remaining lines of a text, as in line_cleaned."""
    text = text or ""
    data = text.encode()
    words = data.split()
    n_words = len(words)
    word_chars = len(text) - len(data) + len(data.translate(None, _SPACE))
    n_symbols = len(data) - len(data.translate(None, _SYMBOLS))

    kept, seen, n_dup, lost, removed = [], set(), 0, 0, 0
    for together in sentence_lines(text.split("\n")):
        broken = len(together) > 1 and line_fails(" ".join(together))
        for line in together:
            size = len(line.encode().translate(None, _SPACE))
            if size:
                if line in seen:
                    n_dup += 1
                seen.add(line)
                fails = line_fails(line)
                if broken or fails and (len(together) == 1 or fails != "punctuation"):
                    lost += size
                    removed += 1
                    continue
            kept.append(line)

    n_repeat = repeated_words(words)
    base_failed = n_words < LEAST_WORDS or 100 * n_repeat > MOST_REPEATED * n_words
    share = lost / max(1, len(data.translate(None, _SPACE)))
    return (
        n_words, word_chars, n_symbols, n_dup, n_repeat, base_failed, not base_failed and share <= MOST_LOST,
        removed, share, "\n".join(kept),
    )


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in three-word windows found twice or more."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    codes = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    pairs = np.unique(codes[:-1] * len(numbers) + codes[1:], return_inverse=True)[1]
    _, window, times = np.unique(pairs[:-1] * len(numbers) + codes[2:], return_inverse=True, return_counts=True)
    again = times[window] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : len(again) + shift] |= again
    return int(covered.sum())


_RESULTS = {
    "n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
    "base_failed": "boolean", "kept": "boolean", "n_lines_removed": "long", "lost_share": "double", "clean_text": "string",
}
_ARROW = {"long": pa.int64(), "boolean": pa.bool_(), "double": pa.float64(), "string": pa.string()}


def line_cleaned(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of docs: doc_id; n_words, word_chars (code points in
    words), n_symbols, n_dup_lines (lines equal to an earlier one) and
    n_repeat_words; base_failed (too short or too repetitive); kept;
    n_lines_removed and lost_share; clean_text, the lines that stay.

    Words are runs of characters other than ASCII white space. A null or empty
    text has no words and is not kept."""

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [judge(t.as_py()) for t in batch.column(1)]
            columns = [pa.array([r[k] for r in rows], _ARROW[t]) for k, t in enumerate(_RESULTS.values())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *_RESULTS])

    return mapped(docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col), judged, "doc_id long, " + ", ".join(f"{n} {t}" for n, t in _RESULTS.items())
    )


def kept_documents(docs: DataFrame, text_col: str = "text", length_col: str | None = None) -> DataFrame:
    """The rows of docs that are kept, with all their columns: their text
    without the lines that failed, and length_col, if given, its new length."""
    names = docs.columns
    place = names.index(text_col)

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, clean = list(_RESULTS).index("kept"), list(_RESULTS).index("clean_text")
        for batch in batches:
            rows = [judge(t.as_py()) for t in batch.column(place)]
            stay = pa.array([r[kept] for r in rows], pa.bool_())
            columns = [c.filter(stay) for c in batch.columns]
            columns[place] = pa.array([r[clean] for r in rows if r[kept]], batch.schema.field(place).type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    clean = mapped(docs, passing, docs.schema)
    return clean.withColumn(length_col, F.length(text_col).cast(docs.schema[length_col].dataType)) if length_col else clean
