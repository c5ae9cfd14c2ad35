"""From raw documents to a training mix, in stages.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps.
``run`` writes every stage's result to the shared folder that
``spark.checkpoint.dir`` names, so that a stage never recomputes an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.llm.decontamination import find_leaks
from seastate.llm.language import UNKNOWN, identifier
from seastate.llm.mixing import mix_sources, mixed_texts
from seastate.llm.near_duplicates import drop_near_duplicates
from seastate.llm.repeated_lines import drop_repeated_lines
from seastate.session import work_dir

#: Score below which a text is in none of the learned languages.
LEAST_SCORE = 0.15


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the corpus has labels for. Null texts and texts
    without letters go."""
    found = identifier(docs)(F.col("text"))
    judged = docs.withColumn("_found", found)
    return judged.where((F.col("_found.lang") != UNKNOWN) & (F.col("_found.score") >= LEAST_SCORE)).drop("_found")


def new_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of lines that came before; those of which nothing
    is left go."""
    cleaned = drop_repeated_lines(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, once;
    documents without an id all stay."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return find_leaks(docs, benchmark, "_leak").where(F.size("_leak.hit") == 0).drop("_leak")


def weighted_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The texts of a mix that gives each source its share of words: a row for each
    copy of a document, with parts of it in the last."""
    return mixed_texts(mix_sources(docs))


STAGES = [
    ("known language", known_language),
    ("new lines", new_lines),
    ("one of each near duplicate", one_of_each),
    ("without benchmark", without_benchmark),
    ("weighted mix", weighted_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
