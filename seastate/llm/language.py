"""Language identification by string kernels.

Two texts are similar as far as they contain the same short byte sequences: the
kernel counts the sequences of one to four bytes present in both, divided by the
geometric mean of the two counts (a blended-spectrum presence kernel). A
Nystroem approximation replaces the kernel matrix by similarities to a few
landmark texts, and one-versus-rest kernel ridge regression learns a weight for
each landmark and language.

The kernel is linear in a text's presence vector, so the landmarks' weights fold
into one matrix with a row for each hashed sequence. Scoring a batch of texts is
then one matrix product.

A very long text holds nearly every short sequence, in any language. It is
therefore cut into slices of bounded size, and its vector is the mean of theirs,
which gives the mean of their outputs.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrow import text_udf
from .sampling import stratified

#: Hashed byte sequences told apart.
WIDTH = 1 << 14
#: Texts scored by one matrix product.
BATCH = 64
#: Most bytes of a slice. English prose of this size sets about 3 in 10 entries.
SLICE = 1 << 14
UNKNOWN = "und"

_SHIFT = np.uint32(33 - WIDTH.bit_length())
_SPREAD = np.array([0, 2654435769, 2246822519, 3266489917, 668265263], np.uint32)
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has a row for each hashed sequence and a column for each of
    ``languages``."""

    languages: tuple[str, ...]
    weights: np.ndarray


def presence(text: bytes) -> np.ndarray:
    """The mean over the text's slices of their presence vectors, each scaled to
    length 1. Case of A-Z, digits and ASCII punctuation don't count. Slices are
    equally long and share the sequences that cross from one to the next."""
    letters = np.frombuffer(b" " + b" ".join(text.translate(_LETTERS).split()) + b" ", np.uint8)
    count = -(-len(letters) // SLICE)
    total = np.zeros(WIDTH, np.float32)
    for i in range(count):
        codes = letters[i * len(letters) // count : (i + 1) * len(letters) // count + 3].astype(np.uint32)
        seen = np.zeros(WIDTH, np.float32)
        grams = codes
        for n in range(1, 5):
            seen[(grams * _SPREAD[n] >> _SHIFT).astype(np.intp)] = 1
            grams = (grams[:-1] << np.uint32(8)) | codes[n:]
        total += seen / np.sqrt(seen.sum())
    return total / count


def _packed_presence(texts: Iterable[bytes | None]) -> Iterator[tuple]:
    for text in texts:
        yield (zlib.compress(presence(text or b"").astype(np.float16).tobytes(), 1),)


def train(examples: DataFrame, text: str = "text", lang: str = "lang", rows: int = 1200, landmarks: int = 256, ridge: float = 1e-3) -> LanguageModel:
    """Learn from the rows of ``examples`` that have a text and a language.

    At most about ``rows`` of them are used, spread evenly over the languages
    and chosen by a hash of the text; each is used whole, as a fixed-width
    presence vector. Without any such row the model knows no language.
    """
    known = examples.select(F.col(text).alias("text"), F.col(lang).alias("label")).where("text is not null and label is not null")
    packed_presence = text_udf({"vector": pa.binary()}, lambda: _packed_presence)
    sample = stratified(known, rows).select("label", packed_presence(F.col("text")).alias("p")).select("label", "p.vector").toArrow()
    if not sample.num_rows:
        return LanguageModel((), np.zeros((WIDTH, 0), np.float32))
    vectors = sample["vector"].to_pylist()
    order = np.argsort([hash_of(vector) for vector in vectors], kind="stable")
    labels = np.array(sample["label"].to_pylist())[order]

    def dense(places: np.ndarray) -> np.ndarray:
        return np.vstack([np.frombuffer(zlib.decompress(vectors[i]), np.float16) for i in places]).astype(np.float32)

    base = dense(order[:landmarks])
    kernel = np.vstack([dense(order[i : i + BATCH]) @ base.T for i in range(0, len(order), BATCH)]).astype(np.float64)
    values, axes = np.linalg.eigh(kernel[: len(base)])
    kept = values > 1e-6 * values[-1]
    root = axes[:, kept] / np.sqrt(values[kept])
    features = kernel @ root
    languages = tuple(sorted(set(labels.tolist())))
    targets = (labels[:, None] == np.array(languages)).astype(np.float64)
    solved = np.linalg.solve(features.T @ features + ridge * len(labels) * np.eye(features.shape[1]), features.T @ targets)
    return LanguageModel(languages, np.ascontiguousarray(base.T @ (root @ solved).astype(np.float32)))


def hash_of(vector: bytes) -> int:
    """An order of presence vectors that doesn't depend on how rows arrive."""
    return int.from_bytes(hashlib.blake2b(vector, digest_size=7).digest(), "big")


def scores(model: LanguageModel, texts: Iterable[bytes | None]) -> Iterator[np.ndarray]:
    """The ridge regression's output for each language, text by text."""
    rows = np.zeros((BATCH, WIDTH), np.float32)
    held = 0

    def product() -> np.ndarray:
        return rows[:held] @ model.weights

    for text in texts:
        rows[held] = presence(text or b"")
        held += 1
        if held == BATCH:
            yield from product()
            held = 0
    yield from product()


def identifier(examples: DataFrame, **settings) -> Callable[[Column], Column]:
    """Train on ``examples`` and return a column function from a text to
    ``struct<lang: string, score: double>``.

    ``score`` is the winning language's regression output, held between 0 and 1.
    A null text, one without any letter, and every text of a model that knows no
    language get ``und`` with score 0. Equal outputs go to the first language in
    code point order.
    """
    model = train(examples, **settings)
    sent = examples.sparkSession.sparkContext.broadcast(model)

    def of_texts(texts: Iterable[bytes | None]) -> Iterator[tuple]:
        for row in scores(sent.value, texts):
            best = int(row.argmax())
            yield sent.value.languages[best], float(min(max(row[best], 0), 1))

    udf = text_udf({"lang": pa.string(), "score": pa.float64()}, lambda: of_texts)
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))

    def identify(text: Column) -> Column:
        if not model.languages:
            return unknown
        return F.when(text.rlike(r"\p{L}"), udf(text)).otherwise(unknown)

    return identify
