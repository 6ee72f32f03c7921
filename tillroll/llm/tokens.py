"""Token ids of texts by a byte-level BPE tokenizer file."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np

#: How the tokenizer files split a text into pre-tokens.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same pre-tokens, found faster: most are words, so those are tried first.
WORDS_FIRST = r""" ?\p{L}+|'(?:[stmd]|re|ve|ll)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A file of the tokenizer folder, which the environment variable
    TOKENIZER_DIR names unless it is given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_symbols() -> dict[str, int]:
    """The character that byte-level BPE files write for each byte: printable
    bytes stand for themselves, the others for characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def vocabulary(tokenizer_file: str) -> dict[bytes, int]:
    """The ids of a tokenizer file's tokens, without its special tokens.

    Fails when ids don't follow the order of the merges, as they must to serve
    as merge ranks."""
    with open(tokenizer_file, encoding="utf-8") as f:
        stored = json.load(f)
    special = {t["content"] for t in stored["added_tokens"]}
    symbols = byte_symbols()
    known = {t: i for t, i in stored["model"]["vocab"].items() if t not in special}
    merged = [known["".join(m.split(" ") if isinstance(m, str) else m)] for m in stored["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{tokenizer_file}: token ids don't follow the order of the merges")
    return {bytes(symbols[c] for c in t): i for t, i in known.items()}


class TextEncoder:
    """Encodes whole texts to the ids the tokenizer file gives them.

    The file's merges run in tiktoken, which is several times faster than the
    file's own library and yields the same ids. The strings of special tokens
    count as ordinary text, and none are added."""

    def __init__(self, tokenizer_file: str):
        import tiktoken

        self._bpe = tiktoken.Encoding(
            "texts", pat_str=WORDS_FIRST, mergeable_ranks=vocabulary(tokenizer_file), special_tokens={}
        )

    def ids(self, text: str | None) -> np.ndarray:
        """The ids of a text as unsigned 32-bit integers; a null text has none."""
        return np.array(self._bpe.encode_ordinary(text or ""), "<u4")


@lru_cache(maxsize=2)
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """One encoder per worker process and file."""
    return TextEncoder(tokenizer_file)
