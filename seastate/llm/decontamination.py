"""Removal of benchmark questions and answers from training text.

All benchmark passages go into one Aho-Corasick automaton, which finds every one
of them in a single pass over a text. Texts and passages are compared in a
normalised form: words of letters, digits and characters beyond ASCII, in small
letters, with one space between. Offsets of what was found are mapped back to
the original text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from ..session import cut_lineage
from .arrow import text_udf

#: Words of a passage that counts as leaked.
WINDOW = 10
#: Bytes of benchmark text in one automaton, which takes up to 400 times as much memory.
AUTOMATON_BYTES = 2 << 20

_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def normalised(text: bytes) -> str:
    """The words with a space before and after each, a character for every byte;
    '' without words."""
    words = text.translate(_WORD_BYTES).split()
    return (b" " + b" ".join(words) + b" ").decode("latin-1") if words else ""


def automaton(items: list[tuple[str, bytes]], window: int) -> ahocorasick.Automaton:
    """Every run of ``window`` words of each item, or all of a shorter item's."""
    passages = defaultdict(set)
    for item, text in items:
        words = normalised(text).split(" ")[1:-1]
        for i in range(max(1, len(words) - window + 1) if words else 0):
            passages[" " + " ".join(words[i : i + window]) + " "].add(item)
    found = ahocorasick.Automaton()
    for passage, names in passages.items():
        found.add_word(passage, (passage.count(" ") - 1, tuple(sorted(names))))
    if passages:
        found.make_automaton()
    return found


FIELDS = {
    "n_words": pa.int64(), "hit": pa.list_(pa.int32()), "items": pa.list_(pa.string()),
    "spans": pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])),
}


def stretches(text: bytes, hit: np.ndarray) -> list[dict[str, int]]:
    """Where the runs of the words numbered in ``hit`` (ascending) start and end in
    the text, in code points."""
    if not len(hit):
        return []
    bounds = np.array([m.span() for m in _WORD.finditer(text)])
    # Code points before a byte: all bytes but the continuations.
    points = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
    ends = np.flatnonzero(np.diff(hit, append=hit[-1] + 2) > 1)
    starts = np.append(0, ends[:-1] + 1)
    return [{"start": int(points[bounds[a, 0]]), "end": int(points[bounds[b, 1]])} for a, b in zip(hit[starts], hit[ends], strict=True)]


def scan(texts: Iterable[bytes | None], passages: ahocorasick.Automaton) -> Iterator[tuple]:
    for text in texts:
        plain = normalised(text or b"")
        matches = list(passages.iter(plain)) if plain and len(passages) else []
        if not matches:
            yield max(0, plain.count(" ") - 1), [], [], []
            continue
        spaces = np.flatnonzero(np.frombuffer(plain.encode("latin-1"), np.uint8) == 32)
        hit = np.zeros(len(spaces) - 1, bool)
        items = set()
        for (_, (length, names)), last in zip(matches, np.searchsorted(spaces, [end for end, _ in matches]), strict=True):
            hit[last - length : last] = True
            items.update(names)
        words = np.flatnonzero(hit)
        yield len(hit), words.tolist(), sorted(items), stretches(text, words)


def find_leaks(docs: DataFrame, benchmark: DataFrame, name: str, text: str = "text", window: int = WINDOW, automaton_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """``docs`` with a struct column ``name``: what each text holds of the benchmark.

    ``n_words`` counts the text's words, ``hit`` lists the numbers of those inside
    a leaked passage, ``items`` the ids of the items it comes from, and ``spans``
    the leaked stretches of the original text in code points. ``benchmark`` has
    the columns ``item_id`` and ``text``.

    The items are held in memory on every executor. When they are larger than
    ``automaton_bytes``, they are split over several automata that take turns, with
    the documents written down in between; the spans then come from the words that
    any of them found. A null text has no words, an item
    without words never occurs, and an item without id is reported as ''. Repeated
    items and documents are allowed; ``name`` must not be a column of ``docs``.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.col("text").cast("binary").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + size // automaton_bytes
    found = []
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        sent = docs.sparkSession.sparkContext.broadcast([(r["item"], bytes(r["text"])) for r in own])
        found.append(f"{name}_{part}_of_{parts}")
        docs = docs.withColumn(found[-1], _scanner(sent, window)(F.col(text)))
        if part + 1 < parts:
            docs = cut_lineage(docs)
    if parts == 1:
        return docs.withColumnRenamed(found[0], name)
    hit, items = [F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(f)[field] for f in found])))) for field in ("hit", "items")]
    spans = F.arrow_udf(_all_stretches, from_arrow_type(FIELDS["spans"]))(F.col(text).cast("binary"), hit)
    return docs.withColumn(name, F.struct(F.col(found[0])["n_words"].alias("n_words"), hit.alias("hit"), items.alias("items"), spans.alias("spans"))).drop(*found)


def _all_stretches(texts: pa.Array, hits: pa.Array) -> pa.Array:
    found = [stretches(text.as_py() or b"", np.array(hit.as_py(), np.int64)) for text, hit in zip(texts, hits, strict=True)]
    return pa.array(found, FIELDS["spans"])


def _scanner(sent, window: int) -> Callable[[Column], Column]:
    def prepare():
        passages = automaton(sent.value, window)
        return lambda texts: scan(texts, passages)

    return text_udf(FIELDS, prepare)
