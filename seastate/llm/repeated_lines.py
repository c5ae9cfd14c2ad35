"""Removal of repeated passages of lines.

Every three consecutive lines form a window. A window that occurs more than once
in the corpus stays where it comes first, by document id and line, and its lines
are removed everywhere else. Windows overlap, so a repeated passage of any length
from three lines up goes as a whole, while single common lines stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _windows(lines: DataFrame) -> DataFrame:
    """A row for each window of three lines with words: its first and last line
    number and its hash."""
    worded = F.filter(F.transform("_lines", lambda line, i: F.struct(i.alias("i"), F.btrim(line, F.lit(" \t\r\f\v")).alias("line"))), lambda x: x["line"] != "")
    hashed = lines.withColumn("_worded", F.transform(worded, lambda x: F.struct(x["i"].alias("i"), F.xxhash64(x["line"]).alias("h")))).where("size(_worded) >= 3")
    count = F.size("_worded") - 2
    three = F.arrays_zip(*[F.slice("_worded", 1 + k, count).alias(f"w{k}") for k in range(3)])
    return hashed.select("_doc", "_tie", F.explode(three).alias("w")).select(
        "_doc", "_tie", F.col("w.w0.i").alias("first"), F.col("w.w2.i").alias("last"), F.xxhash64("w.w0.h", "w.w1.h", "w.w2.h").alias("window")
    )


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row of ``docs`` with cleaned ``text``, ``n_lines`` and ``n_removed``.

    Lines end at ``\\n``. Lines compare without white space around them; blank
    lines are no part of windows but go with the passage around them. A null text
    stays null with no lines, and texts of fewer than three lines with words never
    change. Rows without an id aren't compared and stay as they are; repeated rows
    are one document. Other columns stay as they are and follow these four; earlier
    counts of the same names are replaced.
    """
    others = docs.drop(doc_id, text, "n_lines", "n_removed").columns
    carried = [F.col(f"`{name}`").alias(f"_other_{i}") for i, name in enumerate(others)]
    own = docs.select(F.col(doc_id).alias("_doc"), F.col(text).alias("_text"), F.xxhash64(text).alias("_tie"), *carried)
    split = F.split("_text", "\n", -1)
    windows = _windows(own.where("_doc is not null").withColumn("_lines", split))
    place = F.struct("_doc", "first")
    firsts = windows.groupBy("window").agg(F.min(place).alias("origin"), F.max(place).alias("latest")).where("origin < latest").drop("latest")
    later = windows.join(firsts, "window").where(place > F.col("origin"))
    covered = later.groupBy("_doc", "_tie").agg(F.collect_set(F.struct("first", "last")).alias("_covered"))

    joined = own.join(covered, ["_doc", "_tie"], "left").withColumn("_lines", split)
    removed = F.flatten(F.transform("_covered", lambda w: F.sequence(w["first"], w["last"])))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), removed)
    joined = joined.withColumn("_kept", F.when(F.col("_covered").isNotNull(), kept))
    cleaned = F.array_join(F.transform("_kept", lambda i: F.get("_lines", i)), "\n")
    n_lines = F.coalesce(F.size("_lines"), F.lit(0))
    return joined.select(
        F.col("_doc").alias(doc_id),
        F.when(F.col("_kept").isNull(), F.col("_text")).otherwise(cleaned).alias(text),
        F.when(F.col("_text").isNull(), 0).otherwise(n_lines).cast("long").alias("n_lines"),
        F.when(F.col("_kept").isNull(), 0).otherwise(n_lines - F.size("_kept")).cast("long").alias("n_removed"),
        *[F.col(f"_other_{i}").alias(name) for i, name in enumerate(others)],
    )
