"""Bounded samples of texts for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def _hash() -> Column:
    return F.xxhash64(F.lit("sample"), "text").alias("hash")


def _place(hashed: str) -> Column:
    """A number in [0, 1) that depends on the text only."""
    return F.pmod(hashed, F.lit(1 << 30)) / F.lit(float(1 << 30))


def stratified(examples: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` distinct rows of ``examples`` (text, label), the same number for
    each label as far as it has them, chosen by a hash of the text.

    Copies of a text count once, and every label keeps an example. Labels are
    classes to learn: few, and never null here.
    """
    hashed = examples.select("text", "label", _hash())
    counts = hashed.select("label", "hash").distinct().groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.min(_place("hash")).alias("least")).collect()
    if not counts:
        return examples
    share = F.create_map(*[F.lit(x) for r in counts for x in (r["label"], max(rows / len(counts) / r["n"], r["least"]))])
    chosen = hashed.where(_place("hash") <= F.element_at(share, F.col("label")))
    return chosen.groupBy("label", "hash").agg(F.first("text").alias("text")).select("text", "label")


def text_copies(texts: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """``hash`` and ``count`` of each distinct text of ``texts`` (text), or only of its
    rows whose ``doc_id`` is ``among`` the given ones. No text is moved for this."""
    rows = texts.select(_hash()) if among is None else texts.select("doc_id", _hash()).join(among, "doc_id", "left_semi")
    return rows.groupBy("hash").count()


def proportional(texts: DataFrame, rows: int, among: DataFrame | None = None) -> DataFrame:
    """Distinct texts of ``texts`` (text), and how many ``times`` each is taken, so
    that about ``rows`` are taken in all. With ``among`` (doc_id), only the rows of
    those documents count.

    A text with many copies is taken in proportion to them, so the sample is made
    up like the whole. Fractions are rounded up or down by a hash of the text.
    """
    copies = cut_lineage(text_copies(texts, among))
    share = min(1.0, rows / max(1, copies.agg(F.sum("count")).first()[0] or 0))
    taken = copies.select("hash", F.ceil(F.col("count") * share - _place("hash")).alias("times")).where("times > 0")
    chosen = texts.select("text", _hash()).join(F.broadcast(taken), "hash")
    return chosen.groupBy("hash", "times").agg(F.first("text").alias("text")).select("text", "times")
