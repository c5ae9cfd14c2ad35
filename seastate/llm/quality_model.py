"""Text quality learned from trusted good texts and unlabelled ones.

Nobody labels bad web text exhaustively, so the classifier needs none: it learns
from positives and a sample of unlabelled text. With the share of good texts
(the class prior) estimated, the risk of calling bad text good can be written as
the unlabelled risk minus the positives' part. That difference is kept from
falling below zero (the non-negative unbiased risk), which stops the model from
overfitting the positives.

A text is described by its shape, not its vocabulary: how often each pair of
neighbouring character kinds occurs (letters by case, digits, white space, and
every ASCII sign on its own), and how often a word repeats the one before. The model therefore works alike in any language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .arrow import text_udf
from .sampling import proportional
from .words import word_hashes

#: Bytes of a text counted at once.
SLICE = 1 << 20


def _kinds() -> np.ndarray:
    """Small letters, capitals, digits, bytes beyond ASCII and control characters
    are one kind each; space, line end and every sign have their own."""
    kinds = np.zeros(256, np.uint16)
    for byte in range(256):
        sign = chr(byte)
        kinds[byte] = 1 if byte >= 128 else 2 if sign.islower() else 3 if sign.isupper() else 4 if sign.isdigit() else 0
    signs = [b for b in range(128) if not chr(b).isalnum() and (b >= 32 and b != 127 or b == 10)]
    kinds[signs] = np.arange(5, 5 + len(signs))
    return kinds


KINDS = _kinds()
COUNT = int(KINDS.max()) + 1
WIDTH = COUNT * COUNT + 2


def shape(text: bytes) -> np.ndarray:
    """Square roots of the shares of each pair of neighbouring kinds and of words
    that repeat the one before, and the text's length on a log scale; the
    beginning and end count as line ends."""
    kinds = KINDS[np.frombuffer(b"\n" + text + b"\n", np.uint8)]
    counts = np.zeros(COUNT * COUNT)
    for start in range(0, len(kinds) - 1, SLICE):
        part = kinds[start : start + SLICE + 1]
        counts += np.bincount(part[:-1] * COUNT + part[1:], minlength=COUNT * COUNT)
    words = word_hashes(text)
    repeats = np.count_nonzero(words[1:] == words[:-1]) / max(1, len(words))
    return np.concatenate([np.sqrt(counts / counts.sum()), [np.sqrt(repeats), np.log1p(len(text)) / 10]]).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float

    def score(self, shapes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(shapes @ self.weights + self.bias, -30, 30)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 300, rate: float = 0.1, decay: float = 1e-4) -> QualityModel:
    """Minimise the non-negative unbiased logistic risk by Adam over all rows.

    Where the estimated risk on bad text falls below zero, the step goes against
    that part's gradient instead.
    """
    weights = np.zeros(positive.shape[1] + 1, np.float32)
    positive = np.hstack([positive, np.ones((len(positive), 1))]).astype(np.float32)
    unlabelled = np.hstack([unlabelled, np.ones((len(unlabelled), 1))]).astype(np.float32)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        of_positive, of_unlabelled = positive @ weights, unlabelled @ weights
        chance_positive, chance_unlabelled = 1 / (1 + np.exp(-of_positive)), 1 / (1 + np.exp(-of_unlabelled))
        bad_risk = np.logaddexp(0, of_unlabelled).mean() - prior * np.logaddexp(0, of_positive).mean()
        bad_slope = unlabelled.T @ chance_unlabelled / len(unlabelled) - prior * (positive.T @ chance_positive) / len(positive)
        good_slope = -prior * (positive.T @ (1 - chance_positive)) / len(positive)
        slope = good_slope + bad_slope if bad_risk >= 0 else -bad_slope
        slope[:-1] += decay * weights[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return QualityModel(weights[:-1].astype(np.float32), float(weights[-1]))


def _packed_shapes(texts: Iterable[bytes | None]) -> Iterator[tuple]:
    for text in texts:
        yield (shape(text or b"").tobytes(),)


def _shapes(texts: DataFrame, rows: int, among: DataFrame | None = None) -> np.ndarray:
    """The shapes of about ``rows`` of the texts, or of those ``among`` the given
    documents; a text with many copies has its share of them."""
    udf = text_udf({"shape": pa.binary()}, lambda: _packed_shapes)
    found = proportional(texts.where("text is not null"), rows, among).select(udf(F.col("text")).alias("s"), "times").select("s.shape", "times").toArrow()
    ordered = sorted(zip(found["shape"].to_pylist(), found["times"].to_pylist(), strict=True))
    shapes = np.frombuffer(b"".join(shape for shape, _ in ordered), np.float32).reshape(-1, WIDTH)
    return np.repeat(shapes, np.array([times for _, times in ordered], np.int64), axis=0)


def _scorer(spark: SparkSession, good: np.ndarray, any_text: np.ndarray, prior: float) -> Callable[[Column], Column]:
    if not len(good) or not len(any_text):
        return lambda text: F.lit(float(prior))
    sent = spark.sparkContext.broadcast(fit(good, any_text, prior))

    def of_texts(texts: Iterable[bytes | None]) -> Iterator[tuple]:
        for text in texts:
            yield (float(sent.value.score(shape(text or b""))),)

    udf = text_udf({"score": pa.float64()}, lambda: of_texts)
    return lambda text: udf(text).getField("score")


def scorer(positives: DataFrame, unlabelled: DataFrame, prior: float, text: str = "text", rows: int = 1500) -> Callable[[Column], Column]:
    """Learn from at most about ``rows`` positive and twice as many unlabelled
    texts, each described whole, and return a column function from a text to the
    estimated chance that it is good.

    A null text scores like an empty one. Without positives or unlabelled texts
    nothing can be learned, and every text scores the prior.
    """
    good, any_text = (texts.select(F.col(text).alias("text")) for texts in (positives, unlabelled))
    return _scorer(positives.sparkSession, _shapes(good, rows), _shapes(any_text, 2 * rows), prior)


def scorer_of_labelled(docs: DataFrame, good: DataFrame, prior: float, rows: int = 1500) -> Callable[[Column], Column]:
    """``scorer`` for positives that are known by their ids: ``good`` (doc_id) names
    them among ``docs`` (doc_id, text), which are the unlabelled texts too. Only ids
    and hashes of texts are joined, however long the texts are."""
    return _scorer(docs.sparkSession, _shapes(docs, rows, good.select("doc_id")), _shapes(docs, 2 * rows), prior)
