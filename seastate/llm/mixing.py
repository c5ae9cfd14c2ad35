"""Mixing of sources to target weights.

Each source gets a target number of words. The mix is made of equal blocks of
words, and the blocks are handed out in two steps of Sainte-Lague apportionment
(highest quotients of weight / 1, 3, 5, ...): first to the sources by target, then
to each source's shards by size. So every shard knows a whole number of blocks,
and it picks them without looking at any other shard.

A shard is a seeded selection of a source's documents, in seeded order. Its blocks
follow each other through all its words. A quota above the number of blocks takes
every block once more; the rest of the quota is picked at even distances from a
seeded start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words in a block.
BLOCK_WORDS = 64
#: Words that a shard has at least, where its source has them.
SHARD_WORDS = 1_000_000
#: Parts into which each source's documents are dealt; shards are runs of parts.
PARTS = 1 << 16


def word_count(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``target`` words for each source of ``sizes`` (source, source_size).

    Sources in code point order, null last, take ``weights`` in turn and share
    ``share`` times all words by weight. No target exceeds ``most`` times its
    source's size; what is left over goes to the other sources by weight. The
    sources that reach their bound are those with the lowest bound for their
    weight, so one pass in that order settles all of them.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_bound = Window.orderBy("_bound", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    limit = most * F.col("source_size")
    total = share * F.sum("source_size").over(everything)
    before = F.coalesce(F.sum(limit).over(by_bound.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rate = (total - before) / F.sum("_weight").over(by_bound.rowsBetween(0, Window.unboundedFollowing))
    level = F.max(F.when(F.col("_rate") < F.col("_bound"), F.col("_rate"))).over(everything)
    return (
        sizes.withColumn("_weight", weight.cast("double"))
        .withColumn("_bound", limit / F.col("_weight"))
        .withColumn("_rate", rate)
        .withColumn("target", F.least(limit, F.coalesce(level * F.col("_weight"), limit)))
        .drop("_weight", "_bound", "_rate")
    )


def apportion(shares: DataFrame, group: list[str], order: str, weight: str, seats: Column) -> DataFrame:
    """``shares`` with the column ``seats``: how many of its group's ``seats`` each
    row gets by highest quotients. Equal quotients go by ``order``.

    With n rows and s seats in a group, every quotient above weights / (s - n / 2)
    certainly wins and none below weights / (s + n / 2) can, so at most 2 n
    quotients of a group are compared, however many seats it has.
    """
    own = Window.partitionBy(*group)
    ranked = Window.partitionBy(*group).orderBy(F.desc("_quotient"), order)

    def won(at: Column) -> Column:
        return F.floor(F.col(weight) * at / F.col("_sum") + 0.5)

    sized = shares.withColumns({"_seats": seats.cast("long"), "_sum": F.sum(weight).over(own).cast("double"), "_n": F.count(F.lit(1)).over(own)})
    sure = F.when(F.col("_sum") > 0, won(F.greatest(F.lit(0), F.col("_seats") - F.col("_n") / 2))).otherwise(0)
    possible = F.when(F.col("_sum") > 0, won(F.col("_seats") + F.col("_n") / 2)).otherwise(0)
    sized = sized.withColumns({"_sure": sure, "_possible": possible}).withColumn("_open", F.col("_seats") - F.sum("_sure").over(own))
    wanted = F.when(F.col("_possible") > F.col("_sure"), F.sequence(F.col("_sure"), F.col("_possible") - 1))
    quotients = sized.withColumn("_seat", F.explode_outer(wanted)).withColumn("_quotient", F.col(weight) / (2 * F.col("_seat") + 1))
    won_late = F.col("_seat").isNotNull() & (F.row_number().over(ranked) <= F.col("_open"))
    counted = quotients.withColumn("_won", won_late.cast("long")).groupBy(*shares.columns, "_sure").agg(F.sum("_won").alias("_late"))
    return counted.select(*shares.columns, (F.col("_sure") + F.col("_late")).alias("seats"))


def _part(doc_id: str, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.lit("part"), doc_id), F.lit(PARTS))


def mix_sources(docs: DataFrame, seed: int = 0, block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS, **shares) -> DataFrame:
    """What a mix takes of each document of ``docs`` (doc_id, text, source).

    Returns doc_id, text and source with

    * ``size`` and ``source_size``, in words, and the source's ``target``;
    * ``copies``: how often the mix takes the whole document;
    * ``pieces``: stretches of words (first, length) that it takes once more;
    * ``taken``: all words taken, repeats counted.

    ``shares`` are settings of ``targets``. The result depends on the rows and the
    seed only. Null sources form a source; null and empty texts have size 0 and
    give nothing. Repeated rows count as documents of their own; rows without an id
    are kept together in one part. Other columns are ignored.
    """
    named = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    sized = docs.select("doc_id", "text", F.col("source").cast("string").alias("source")).withColumns({"size": word_count(F.col("text")), "_source": named, "_part": _part("doc_id", seed)})

    # One row for each source and part: small next to the documents.
    parts = sized.groupBy("_source", "_part").agg(F.first("source").alias("source"), F.sum("size").alias("_words"))
    sources = parts.groupBy("_source").agg(F.first("source").alias("source"), F.sum("_words").alias("source_size"))
    sources = targets(sources, **shares).withColumn("_all", F.lit(0))
    blocks = F.round(F.sum("target").over(Window.partitionBy("_all")) / block_words)
    sources = apportion(sources, ["_all"], "_source", "target", blocks).withColumnRenamed("seats", "_blocks")

    shards = F.greatest(F.lit(1), F.least(F.lit(PARTS), F.floor(F.col("source_size") / shard_words)))
    dealt = parts.drop("source").join(sources.drop("source", "_all"), "_source").withColumn("_shard", F.floor(F.col("_part") * shards / PARTS))
    quotas = dealt.groupBy("_source", "_shard").agg(F.sum("_words").alias("_length"), F.first("_blocks").alias("_blocks"))
    quotas = apportion(quotas, ["_source"], "_shard", "_length", F.col("_blocks")).drop("_blocks")
    in_shard = Window.partitionBy("_source", "_shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    dealt = dealt.withColumn("_before", F.coalesce(F.sum("_words").over(in_shard), F.lit(0))).join(quotas, ["_source", "_shard"])

    # The documents of a part in seeded order, as stretches of their shard's words.
    in_part = Window.partitionBy("_source", "_part").orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "size", "_tie")
    end = F.sum("size").over(in_part.rowsBetween(Window.unboundedPreceding, 0))
    placed = sized.withColumn("_tie", F.xxhash64("text")).withColumn("_end", end).drop("source", "_tie")
    source = F.when(F.col("_source") != "", F.substring("_source", 2, 1 << 30)).alias("source")
    placed = placed.join(dealt, ["_source", "_part"]).select("*", source).withColumns({"_end": F.col("_before") + F.col("_end")})
    return _pick(placed.withColumn("_start", F.col("_end") - F.col("size")), seed, block_words)


def _pick(placed: DataFrame, seed: int, block_words: int) -> DataFrame:
    length = F.greatest(F.col("_length"), F.lit(1))
    count = F.greatest(F.lit(1), F.round(F.col("_length") / block_words).cast("long"))
    placed = placed.withColumns({"_length": length, "_count": count}).withColumn("seats", F.least(F.col("seats"), 2 * F.col("_count")))
    placed = placed.withColumns({"copies": F.floor(F.col("seats") / F.col("_count")), "_rest": F.col("seats") % F.col("_count"), "_shift": F.pmod(F.xxhash64(F.lit(seed), "_source", "_shard"), "_count")})

    def block_of(word: Column) -> Column:
        return F.floor(word * F.col("_count") / F.col("_length"))

    def first_word(block: Column) -> Column:
        return F.ceil(block * F.col("_length") / F.col("_count"))

    # Block b is picked where (b * rest + shift) div count steps up.
    def picked(block: Column) -> Column:
        return F.floor(((block + 1) * F.col("_rest") + F.col("_shift")) / F.col("_count")) > F.floor((block * F.col("_rest") + F.col("_shift")) / F.col("_count"))

    def piece(block: Column) -> Column:
        first = F.greatest(first_word(block), F.col("_start"))
        return F.struct((first - F.col("_start")).alias("first"), (F.least(first_word(block + 1), F.col("_end")) - first).alias("length"))

    spanned = F.when((F.col("size") > 0) & (F.col("_rest") > 0), F.sequence(block_of(F.col("_start")), block_of(F.col("_end") - 1)))
    pieces = F.filter(F.transform(F.filter(F.coalesce(spanned, F.array().cast("array<bigint>")), picked), piece), lambda p: p["length"] > 0)
    extra = F.aggregate(F.col("pieces"), F.lit(0).cast("long"), lambda total, p: total + p["length"])
    return placed.withColumn("pieces", pieces).select("doc_id", "text", "source", "size", "source_size", "target", "copies", "pieces", (F.col("copies") * F.col("size") + extra).alias("taken"))


def mixed_texts(mix: DataFrame) -> DataFrame:
    """The mix itself: a row for each whole copy of a document, and one with the
    pieces it takes besides, each on its own line. ``mix`` is the result of
    ``mix_sources``; ``copy`` numbers a document's rows from 0."""
    words = F.when(F.size("pieces") > 0, F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)))
    # Words are split off before the rows multiply, so once for each document.
    rows = mix.withColumn("_words", words).withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies").cast("int"))))
    cut = F.transform("pieces", lambda p: F.array_join(F.slice(F.col("_words"), (p["first"] + 1).cast("int"), p["length"].cast("int")), " "))
    whole = F.col("copy") < F.col("copies")
    text = F.when(whole, F.col("text")).otherwise(F.array_join(cut, "\n")).alias("text")
    return rows.where("size > 0").where(whole | (F.size("pieces") > 0)).select("doc_id", text, "source", "copy")
