"""One report for each corpus operator.

Each function takes ``(spark, data_dir)``, reads the tables ``documents``,
``benchmark`` and ``labels`` of that folder whole, and returns a row for every
document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import decontamination, language, mixing, near_duplicates, packing, quality_model, quality_rules, repeated_lines, repeated_passages, secret_scan


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The fold of a document, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes of each
    document, and how its source's target compares with its size."""
    mix = mixing.mix_sources(_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies", "pieces")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each text, learned from three quarters of the documents;
    ``held_out`` marks the others, which show how well that went."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", _fold(4) == 2)
    identify = language.identifier(docs.where("not held_out"))
    found = docs.select("doc_id", "held_out", identify(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document holds of the benchmark's questions and answers."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(docs, _table(spark, data_dir, "benchmark"), "leak").select("doc_id", "leak.*")
    return found.select(
        "doc_id", "n_words", F.size("hit").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"), (F.size("hit") > 0).alias("contaminated"), "spans",
    )


def found_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in each document, counted by form and listed with their places."""
    found = secret_scan.scan_secrets(_table(spark, data_dir, "documents"))
    known = F.filter("secrets", lambda s: s["kind"] != "random")

    def listed(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.filter("secrets", lambda s: s["kind"] == F.lit(kind))).cast("long").alias(f"n_{kind}") for kind in secret_scan.FORMS]
    return found.select("doc_id", *counts, F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the passages of lines that came before in the corpus."""
    return repeated_lines.drop_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"), k=3, percent=90)


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of each document's lines and words, and whether it is kept."""
    found = _table(spark, data_dir, "documents").select("doc_id", quality_rules.clean_lines(F.col("text")).alias("found"))
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return found.select("doc_id", *[F.col(f"found.{name}").alias(name) for name in measures])


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each text is good, learned from two thirds of the labels;
    ``held_out`` marks the other third, which shows how well that went."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text").withColumn("held_out", _fold(3) == 1)
    labels = _table(spark, data_dir, "labels").where(_fold(3) != 1).where("quality is not null")
    prior = labels.agg(F.avg("quality")).first()[0]
    seen = docs.where("not held_out")
    score = quality_model.scorer_of_labelled(seen, labels.where("quality = 1"), 0.5 if prior is None else prior)
    scored = docs.select("doc_id", "held_out", score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in passages of 50 words or more that
    an earlier document has, and a digest of the others."""
    kept = repeated_passages.drop_repeated_passages(_table(spark, data_dir, "documents"))
    spaces = r"[\x20\x09-\x0D]+"
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), spaces, " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each part of each document stands in training sequences of 2048 ids."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), packing.vocabulary_path())
