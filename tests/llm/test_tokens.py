"""Token ids, files, packing and counts against the tokenizer libraries."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from tillroll.llm import byte_pair, packing, token_counts, token_files
from tillroll.llm.tokens import PRE_TOKENS, WORDS_FIRST


def file_ids(folder, texts, end):
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [end] for t in texts]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_files_give_back_every_id(spark, docs, no_docs, texts, tokenizers, workdir):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    token_files.write_files(docs, workdir, path, 0)
    ids = file_ids(tokenizers, texts, 0)
    starts = np.cumsum([0, *map(len, ids)]).tolist()
    assert sorted(map(tuple, token_files.read_summary(spark, workdir).collect())) == [
        (i, starts[i], len(x), crc(x)) for i, x in enumerate(ids)
    ]
    row = spark.read.schema(token_files.FILE_SCHEMA).parquet(workdir).first().asDict()
    last = len(row["doc_ids"]) - 1
    assert token_files.document_ids(row, last).tolist() == ids[row["doc_ids"][last]]
    token_files.write_files(no_docs, workdir + "-none", path, 0)
    assert token_files.read_summary(spark, workdir + "-none").count() == 0


def test_grammar_expands_to_what_it_replaced():
    draw = random.Random(2)
    docs = [[draw.choice([1, 1, 2, 3, 50_000]) for _ in range(draw.randint(1, 900))] for _ in range(30)]
    ends = np.cumsum([len(d) for d in docs])
    ids = np.array(sum(docs, []), "<u4")
    first, rules, symbols, symbol_ends = token_files.compress(ids, ends)
    assert len(symbols) < len(ids) / 2 and len(symbol_ends) == len(docs)
    full = token_files.expansions(first, rules)
    assert token_files.expand(symbols, first, full).tolist() == ids.tolist()
    assert token_files.expand(symbols[: symbol_ends[0]], first, full).tolist() == docs[0]


def test_grammar_of_pairs_that_share_slots_and_cross_slices(monkeypatch):
    monkeypatch.setattr(token_files, "SLOTS", 4)
    monkeypatch.setattr(token_files, "SLICE", 7)
    ids, ends = np.array([1, 2, 3, 4, 5, 6, 7, 8, 9] * 100, "<u4"), np.array([450, 900])
    first, rules, symbols, symbol_ends = token_files.compress(ids, ends)
    assert 0 < len(rules) and len(symbols) < len(ids) / 2 and symbol_ends[-1] == len(symbols)
    assert token_files.expand(symbols, first, token_files.expansions(first, rules)).tolist() == ids.tolist()


def test_pieces_fill_sequences_without_gaps(docs, no_docs, texts, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    rows = packing.packed(packing.token_pieces(docs, path, 2, 64), 64).collect()
    parts = defaultdict(list)
    for r in rows:
        parts[r.doc_id].append(r)
    for i, ids in enumerate(file_ids(tokenizers, texts, 2)):
        pieces = sorted(parts[i], key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(len(pieces)))
        assert [r.start for r in pieces] == np.cumsum([0, *[r.length for r in pieces]])[:-1].tolist()
        assert all(r.ids_crc32 == crc(ids[r.start : r.start + r.length]) for r in pieces)
        assert sum(r.length for r in pieces) == len(ids) and all(r.length == 64 for r in pieces[1:])
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([0, *[n for _, n in sorted(places)]]).tolist()
        assert [o for o, _ in sorted(places)] == ends[:-1] and ends[-1] <= 64
    assert len(sequences) <= -(-sum(r.length for r in rows) // 64) + 1
    assert packing.packed(packing.token_pieces(no_docs, path, 2, 64), 64).count() == 0


def best_fit(counts):
    """Sequences that best fit decreasing needs."""
    rooms = []
    for n in sorted(Counter(counts).elements(), reverse=True):
        fits = [i for i, room in enumerate(rooms) if room >= n]
        if fits:
            rooms[min(fits, key=rooms.__getitem__)] -= n
        else:
            rooms.append(1024 - n)
    return len(rooms)


def test_fillings_use_every_length_and_no_more_than_best_fit():
    draw = random.Random(4)
    for counts in ({1: 5000}, {1024: 7, 1023: 3, 1: 1}, Counter(draw.randint(1, 900) for _ in range(3000))):
        used = Counter()
        for filling, times in packing.fillings(counts, 1024):
            assert sum(filling) <= 1024
            for n in filling:
                used[n] += times
        assert used == Counter(counts)
        assert sum(t for _, t in packing.fillings(counts, 1024)) <= best_fit(counts)


def test_fillings_go_back_to_save_sequences():
    lengths = [524, 481, 443, 400, 377, 301, 247, 199, 100]
    for times in (1, 7, 1000):
        found = packing.fillings(dict.fromkeys(lengths, times), 1024)
        assert sum(t for _, t in found) == 3 * times
        assert sum((Counter({n: t * f.count(n) for n in f}) for f, t in found), Counter()) == dict.fromkeys(lengths, times)


def test_counts_follow_edits(docs, no_docs, texts, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    expected = {(i, len(ids) - 1) for i, ids in enumerate(file_ids(tokenizers, texts, 0))}
    assert {(r.doc_id, r.n_tokens) for r in token_counts.counted(docs, path).collect()} == expected
    assert token_counts.counted(no_docs, path).count() == 0
    count, draw = token_counts.piece_counter(path), random.Random(5)
    bits = [" ", "  ", "\n", "ab", "é", "1", "'s", "'", "!", "word", " the"]
    for _ in range(500):
        text = "".join(draw.choice(bits) for _ in range(12))
        tree = token_counts.CountTree(text, count)
        for _ in range(4):
            a = draw.randint(0, len(text))
            b = draw.randint(a, min(len(text), a + 4))
            new = "".join(draw.choice(bits) for _ in range(draw.randint(0, 3)))
            text = text[:a] + new + text[b:]
            tree.edit(a, b, new)
            assert tree.total == token_counts.CountTree(text, count).total


def test_byte_pairs_as_the_library_has_them(docs, no_docs, texts, tokenizers):
    ranks = byte_pair.read_ranks(os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
    for held in (byte_pair.FREQUENT_WORDS, 20, 0):
        rows = byte_pair.decoded(byte_pair.encoded(docs, ranks, held=held), ranks).collect()
        for r in rows:
            text = texts[r.doc_id] or ""
            ids = library.encode_ordinary(text)
            assert (r.ids, r.n_tokens) == (",".join(map(str, ids)), len(ids))
            assert bytes(r.bytes) == text.encode()
        assert len(rows) == len(texts)
    assert byte_pair.encoded(no_docs, ranks).count() == 0


def test_long_words_take_no_longer_than_their_length_asks(spark, tokenizers):
    ranks = byte_pair.read_ranks(os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken"))
    library, draw = tiktoken.Encoding("own", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={}), random.Random(8)
    texts = ["".join(draw.choices("etaoinshrdluéñ日", k=n)) for n in [300] * 50 + [100_000]] + ["a" * 5000, "ab" * 3000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in byte_pair.encoded(rows, ranks).collect():
        assert r.ids == ",".join(map(str, library.encode_ordinary(texts[r.doc_id])))


def test_merges_and_tokens_stay_out_of_the_plan(docs, tokenizers, capsys):
    ranks = byte_pair.read_ranks(os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken"))
    byte_pair.decoded(byte_pair.encoded(docs, ranks), ranks).explain(True)
    assert len(capsys.readouterr().out) < 20_000


def test_words_are_split_as_the_pattern_says(spark):
    library, draw = regex.compile(PRE_TOKENS), random.Random(6)
    texts = ["".join(draw.choice([" ", " ", "\n", "\u00a0", "a", "é", "1", "'s", "'", "!", "日", "🙂"]) for _ in range(9)) for _ in range(5000)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", byte_pair.words_of("text").alias("words"))
    for r in rows.collect():
        assert r.words == library.findall(r.text)


def test_words_first_gives_the_same_words():
    plain, faster, draw = regex.compile(PRE_TOKENS), regex.compile(WORDS_FIRST), random.Random(9)
    bits = [" ", "  ", "\n", "\u00a0", "a", "é", "1", "²", "'s", "'ll", "'re", "'", "!", "日", "🙂"]
    for _ in range(5000):
        text = "".join(draw.choice(bits) for _ in range(9))
        assert plain.findall(text) == faster.findall(text)
