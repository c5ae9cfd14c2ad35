"""Documents as token ids, packed into training sequences of one length.

A document is its text's ids and an end mark. Documents longer than a sequence fill
as many sequences as they can; what is left of them is packed with the short ones.
Tasks pack the documents they read, a bounded number at a time, so no text moves.

Windows get their documents by multiway differencing (Karmarkar and Karp). Each
document starts as a partition of its own, with all windows but one empty. The two
most unequal partitions are merged again and again, the fullest window of one with
the emptiest of the other, until one partition with nearly equal windows is left.
There are more windows whenever these can't hold everything. What then still sticks
out of a window is cut off and fills the gaps of others, so few documents are cut.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .words import slices

#: Bytes of an id: unsigned, little-endian.
WIDTH = 4
#: Windows that are packed together.
GROUP = 256
#: Words whose ids a process remembers, and the longest of them in bytes.
REMEMBERED = 500_000
LONGEST = 64
#: A control character that is encoded between words, to tell their ids apart.
BETWEEN = b"\x1c"
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def vocabulary_path(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Ids of texts by a tokenizer that drops white space and case, so that words can
    be encoded one by one and each common word only once."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        self.tokenizer = Tokenizer.from_str(tokenizer)
        # Lower-case ASCII words are normal already.
        self.plain = Tokenizer.from_str(tokenizer)
        self.plain.normalizer = None
        self.known: dict[bytes, bytes] = {}
        (self.between,) = _encode(self.plain, BETWEEN)

    def __call__(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text, end to end."""
        return b"".join([self._ids(part.split()) for part in slices(text.lower())])

    def _each(self, tokenizer: Tokenizer, words: list[bytes]) -> list[bytes]:
        """The ids of each word."""
        if any(BETWEEN in word for word in words):
            return [_encode(tokenizer, word).tobytes() for word in words]
        ids = _encode(tokenizer, (b" " + BETWEEN + b" ").join(words))
        ends = [*(np.flatnonzero(ids == self.between) * WIDTH).tolist(), len(ids) * WIDTH]
        found = ids.tobytes()
        return [found[a:b] for a, b in zip([0, *(end + WIDTH for end in ends)], ends, strict=False)]

    def _ids(self, words: list[bytes]) -> bytes:
        known = self.known
        new = [word for word in set(words) if word not in known]
        if len(known) + len(new) > REMEMBERED:
            known.clear()
            new = list(set(words))
        for tokenizer, own in ((self.plain, [w for w in new if w.isascii()]), (self.tokenizer, [w for w in new if not w.isascii()])):
            if own:
                known.update(zip(own, self._each(tokenizer, own), strict=True))
        ids = b"".join([known[word] for word in words])
        for word in new:
            if len(word) > LONGEST:
                del known[word]
        return ids


def _encode(tokenizer: Tokenizer, text: bytes) -> np.ndarray:
    (found,) = tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)
    return np.array(found.ids, "<u4")


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> Encoder:
    return Encoder(tokenizer)


def differencing(sizes: np.ndarray, count: int) -> np.ndarray:
    """The window, of ``count``, for each of ``sizes``."""
    start = np.zeros(count, np.int64)
    heap = []
    for i, size in enumerate(sizes.tolist()):
        sums = start.copy()
        sums[0] = size
        # The spread, a number that settles ties, sums from large to small, members and their windows.
        heap.append((-size if count > 1 else 0, i, sums, np.array([i]), np.array([0])))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tie, sums, members, windows = heapq.heappop(heap)
        _, _, other, more, theirs = heap[0]
        sums = sums + other[::-1]
        order = np.argsort(-sums, kind="stable")
        rank = np.empty(count, np.int64)
        rank[order] = np.arange(count)
        sums = sums[order]
        merged = np.concatenate([members, more]), np.concatenate([rank[windows], rank[count - 1 - theirs]])
        heapq.heapreplace(heap, (int(sums[-1] - sums[0]), tie, sums, *merged))
    found = np.zeros(len(sizes), np.int64)
    if heap:
        found[heap[0][3]] = heap[0][4]
    return found


def fill_windows(sizes: np.ndarray, capacity: int) -> list[list[tuple[int, int, int]]]:
    """Windows that hold all of ``sizes``, as lists of (index, from, to)."""
    count = max(1, int(sizes.sum()) // capacity)
    while True:
        place = differencing(sizes, count)
        sums = np.bincount(place, sizes, count)
        if sums.sum() <= count * capacity:
            break
        count += 1
    windows: list[list[tuple[int, int, int]]] = [[] for _ in range(count)]
    room = [capacity] * count
    spare = []
    for i in np.argsort(-sizes, kind="stable").tolist():
        window, size = int(place[i]), int(sizes[i])
        fits = min(size, room[window])
        if fits:
            windows[window].append((i, 0, fits))
            room[window] -= fits
        if fits < size:
            spare.append((i, fits, size))
    for window in range(count):
        while room[window] and spare:
            i, start, end = spare.pop()
            fits = min(end - start, room[window])
            windows[window].append((i, start, start + fits))
            room[window] -= fits
            if start + fits < end:
                spare.append((i, start + fits, end))
    return windows


class _Packer:
    """Pieces of the documents that a task has read so far."""

    def __init__(self, capacity: int, first: int):
        self.capacity, self.next = capacity, first
        self.waiting: list[tuple[int | None, int, bytes, int]] = []  # document, start, ids, the document's ids in all
        self.tokens = 0
        self.done: list[tuple] = []

    def add(self, doc: int | None, ids: bytes) -> None:
        total = len(ids) // WIDTH
        whole = total - total % self.capacity
        for start in range(0, whole, self.capacity):
            self._write([(doc, start, ids[start * WIDTH : (start + self.capacity) * WIDTH], total)])
        if whole < total:
            self.waiting.append((doc, whole, ids[whole * WIDTH :], total))
            self.tokens += total - whole
        most = GROUP * self.capacity
        if self.tokens >= most:
            # What goes beyond the group is cut off for the next, so that its windows are full.
            doc, start, ids, total = self.waiting.pop()
            keep = len(ids) // WIDTH - (self.tokens - most)
            later = (doc, start + keep, ids[keep * WIDTH :], total)
            self.waiting.append((doc, start, ids[: keep * WIDTH], total))
            self.pack()
            if later[2]:
                self.waiting.append(later)
                self.tokens = len(later[2]) // WIDTH

    def pack(self) -> None:
        sizes = np.array([len(ids) // WIDTH for _, _, ids, _ in self.waiting], np.int64)
        for window in fill_windows(sizes, self.capacity) if len(sizes) else ():
            pieces = []
            for i, a, b in window:
                doc, start, ids, total = self.waiting[i]
                pieces.append((doc, start + a, ids[a * WIDTH : b * WIDTH], total))
            self._write(pieces)
        self.waiting, self.tokens = [], 0

    def _write(self, pieces: list[tuple[int | None, int, bytes, int]]) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            length = len(ids) // WIDTH
            self.done.append((doc, start, length, zlib.crc32(ids), total, self.next, offset))
            offset += length
        self.next += 1

    def rows(self) -> pa.RecordBatch:
        columns = list(zip(*self.done, strict=True)) or [()] * 7
        self.done = []
        names = [field.split()[0] for field in PIECES.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], names)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end: int = 1) -> DataFrame:
    """Where each part of each document stands in sequences of up to ``capacity`` ids.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A row is a piece:
    ``length`` ids of a document from ``start`` on, which are at ``offset`` of the
    sequence ``sequence_id``, with their CRC-32 and the number of ids the document
    has, with ``end`` as its last. Null and empty texts are that id alone. Repeated
    rows and rows without an id are documents of their own. Only the last sequences
    of a task can have room left. An empty table gives no pieces.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())
    mark = np.array([end], "<u4").tobytes()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(sent.value)
        packer = _Packer(capacity, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                packer.add(doc.as_py(), encode(text.as_py() or b"") + mark)
            yield packer.rows()
        packer.pack()
        yield packer.rows()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(work, PIECES)
