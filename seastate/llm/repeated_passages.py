"""Removal of long passages that repeat across documents.

Seed and extend: each text is winnowed to a few anchors, short word sequences
chosen by content alone, such that every passage of ``window`` words holds one.
Anchors that occur in several documents are seeds. Around each seed the text is
extended both ways to all passages of ``window`` words that rest on it, and these
are compared between documents. Passages found in a document with a smaller id
merge into maximal repeats, which are cut out.

Text without seeds, normally most of it, costs one small row for every dozen words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import covered, hash_texts, runs, window_hashes, word_bounds

#: Words of an anchor.
ANCHOR = 20


def anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each passage of ``window`` words the hash and place of its anchor: the
    smallest hash of the sequences of ANCHOR words in it, the first if equal."""
    short = window_hashes(words, min(ANCHOR, window))
    span = window - min(ANCHOR, window) + 1
    if len(short) < span:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    at = np.arange(len(short) - span + 1) + np.lib.stride_tricks.sliding_window_view(short, span).argmin(1)
    return short[at], at


def _texts(batch: pa.RecordBatch) -> Iterator[bytes | None]:
    return (text.as_py() for text in batch["text"])


def _rows(doc: pa.Array, tie: pa.Array, counts: list[int], **columns: np.ndarray) -> pa.RecordBatch:
    """The arrays as columns, with the id of the document that each row is from."""
    which = pa.array(np.repeat(np.arange(len(counts)), counts))
    return pa.RecordBatch.from_pydict({"doc": doc.take(which), "tie": tie.take(which), **{k: pa.array(v) for k, v in columns.items()}})


def _joined(parts: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *parts]).astype(kind)


def _anchor_rows(window: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(anchors(words, window)[0]).view(np.int64) for words in hash_texts(_texts(batch))]
            yield _rows(batch["doc"], batch["tie"], list(map(len, found)), anchor=_joined(found, np.int64))

    return work


def _passage_rows(window: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, hashes = [], []
            for words, seeds in zip(hash_texts(_texts(batch)), batch["seeds"], strict=True):
                own = anchors(words, window)[0].view(np.int64)
                starts.append(np.flatnonzero(np.isin(own, seeds.values.to_numpy(zero_copy_only=False))))
                hashes.append(window_hashes(words, window)[starts[-1]].view(np.int64))
            yield _rows(batch["doc"], batch["tie"], list(map(len, starts)), start=_joined(starts, np.int32), passage=_joined(hashes, np.int64))

    return work


def _cut_rows(window: int):
    def cut(text: bytes | None, found: list[int] | None) -> tuple[bytes | None, int, int]:
        begins, _ = word_bounds(text or b"")
        if not found:
            return text, len(begins), 0
        gone = covered(np.array(found), window, len(begins))
        places = np.append(begins, len(text))
        kept, last = [], 0
        for first, end in zip(*runs(gone), strict=True):
            kept.append(text[last : places[first]])
            last = places[end]
        return b"".join([*kept, text[last:]]), len(begins), int(gone.sum())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [cut(text, found.as_py()) for text, found in zip(_texts(batch), batch["found"], strict=True)]
            texts, n_words, n_removed = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], pa.array(texts, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                ["doc_id", "text", "n_words", "n_removed"],
            )

    return work


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` occurs in several documents, with the smallest id that
    has it as ``first``. Keys are counted before they are shuffled, and the join is
    left to Spark, which splits a partition that a very common key makes large."""
    several = rows.groupBy(key).agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    return rows.join(several.drop("last"), key)


def drop_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id``, ``text`` without its repeated words, ``n_words`` and ``n_removed``
    of each document of ``docs`` (doc_id, text).

    A word is removed if a run of ``window`` words that covers it also occurs in a
    document with a smaller id, judged on the texts as given. Words are separated
    by ASCII white space and compare exactly. Null texts have no words and stay
    null, shorter texts never change, and rows without an id aren't compared.
    Repeated rows are one document. Other columns are ignored.
    """
    own = docs.select(F.col("doc_id").cast("long").alias("doc"), F.xxhash64("doc_id", "text").alias("tie"), F.col("text").cast("binary").alias("text"))
    named = own.where("doc is not null")
    dealt = own.repartition("tie")  # read twice, for the passages and for the result
    seeds = _shared(named.mapInArrow(_anchor_rows(window), "doc long, tie long, anchor long"), "anchor")
    seeds = seeds.groupBy("tie").agg(F.collect_set("anchor").alias("seeds"))
    passages = dealt.join(seeds, "tie").mapInArrow(_passage_rows(window), "doc long, tie long, start int, passage long")
    found = _shared(passages, "passage").where("doc > first").groupBy("tie").agg(F.collect_list("start").alias("found"))
    return dealt.join(found, "tie", "left").select("doc", "text", "found").mapInArrow(_cut_rows(window), "doc_id long, text string, n_words long, n_removed long")
