"""Packing of documents into sequences, on small texts made up here."""

import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from seastate.llm import packing

PATH = packing.vocabulary_path()


def _rows():
    """Short and very long texts, null and empty ones, signs that control other
    programs, a repeated row and rows without an id."""
    rng = random.Random(2)
    texts = [None, "", " \n\t ", "One word's", "a\x1cb \x1c x y <|endoftext|>", "é" * 3000, " " * 50_000 + "end", "日本語 Ω 12"]
    texts += [" ".join(f"word{rng.randrange(500)}," for _ in range(rng.randrange(1, 900))) for _ in range(60)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(10, texts[10], "clash"), (None, "no id", "clash")]
    return [*rows, (99, " ".join(f"w{i}" for i in range(40_000)), "clash")]


def test_pieces_hold_every_id_once(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(2)
    got = packing.pack_documents(docs, PATH, capacity=512).collect()
    tokenizer = Tokenizer.from_file(PATH)
    want = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t, _ in rows}
    copies = defaultdict(int)
    for i, _, _ in rows:
        copies[i] += 1
    tokens = defaultdict(int)
    sequences = defaultdict(list)
    for r in got:
        own = want[r.doc_id]
        assert r.doc_tokens == len(own) and r.length > 0
        assert r.ids_crc32 == zlib.crc32(np.array(own[r.start : r.start + r.length], "<u4").tobytes())
        tokens[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert tokens == {i: len(own) * copies[i] for i, own in want.items()}
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 512
    # Only the last windows of the two tasks can have room left.
    assert len(sequences) * 512 - sum(tokens.values()) < 2 * 512


def test_windows_are_nearly_equal():
    rng = np.random.default_rng(4)
    sizes = rng.integers(1, 100, 2000)
    sums = np.bincount(packing.differencing(sizes, 50), sizes, 50)
    assert sums.sum() == sizes.sum() and sums.max() - sums.min() <= 2
    assert packing.differencing(np.array([5, 3]), 1).tolist() == [0, 0]


def test_more_windows_when_they_cannot_hold_everything():
    for sizes in ([7, 7, 7], [10], [1], [10, 10], [6, 6]):
        windows = packing.fill_windows(np.array(sizes), 10)
        assert len(windows) == -(-sum(sizes) // 10)
        parts = sorted(part for window in windows for part in window)
        assert [sum(b - a for i, a, b in parts if i == j) for j in range(len(sizes))] == sizes


def test_no_documents(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
