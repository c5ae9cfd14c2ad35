"""Near duplicates by word shingles: an exact join on Jaccard similarity.

A document is the set of its runs of k words. Two sets of sizes a and b that are
similar enough differ in at most ``(1 - s) / (1 + s) * (a + b)`` shingles. Each set
gets a parity sketch, in which every shingle flips one bit. Two sketches then
differ in no more bits than the sets do in shingles. A sketch is cut into more
parts than similar sets can differ in, so such sets agree in one whole part at
least, and a join on parts finds them all (the pigeonhole principle). The number of
parts depends on the size of the sets, so they are joined in bands of size.

Texts with a common passage share a few parts too. Similar sets share many more: at
least as many as their sketch has beyond the bits in which they can differ. Sets that
share fewer with all others together are left out before anything is compared.

Many near copies of one text share their parts. Comparing all pairs among them
would grow with the square of their number, so the join goes in two steps. First
each set is compared with one typical set of its groups, the one it shares the most
parts with, which links most copies. Then only sets that are still apart are compared,
by short sketches where they lie, and pairs that these can't rule out are verified. No
similar pair is left apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage, work_dir
from .arrow import sent_if_small
from .components import connected_components
from .words import hash_texts, mix, window_hashes

#: Ratio of the largest to the smallest set size in a band.
BAND = 1.5
#: Bits of the short sketches that rule out pairs.
SKETCH_BITS = 1024
#: Sets of a group that are compared with each other in one unit of work.
BLOCK = 2048


def shingles(words: np.ndarray, k: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``k`` words; fewer words make one run."""
    return np.unique(window_hashes(words, min(k, len(words)))) if len(words) else words


def set_id(hashes: np.ndarray) -> int:
    """A hash of the whole set."""
    return int(mix(np.bitwise_xor.reduce(hashes, keepdims=True) + mix(np.sum(hashes, keepdims=True, dtype=np.uint64)))[0].view(np.int64)) if len(hashes) else 0


def most_apart(a: int | np.ndarray, b: int | np.ndarray, percent: int) -> int | np.ndarray:
    """Shingles in which two sets of these sizes and enough similarity can differ."""
    return (100 - percent) * (a + b) // (100 + percent)


def bands(size: int, percent: int) -> list[int]:
    """The band of a set, and the next if a similar larger set can be in it."""
    own = int(np.floor(np.log(size) / np.log(BAND) + 1e-9))
    largest = 100 * size // percent
    return [own] if largest < BAND ** (own + 1) else [own, own + 1]


def needed_parts(band: int, percent: int) -> int:
    """One part more than similar sets of a band can differ in."""
    largest = int(np.ceil(BAND ** (band + 1)))
    return int(most_apart(largest, largest, percent)) + 1


def shared_parts(size: int, band: int, percent: int) -> int:
    """Parts in a band that a set of this size shares with any similar one, at least."""
    partner = min(int(np.ceil(BAND ** (band + 1))), 100 * size // percent)
    return needed_parts(band, percent) - int(most_apart(size, max(size, partner), percent))


def part_keys(hashes: np.ndarray, percent: int) -> Iterator[np.ndarray]:
    """For each band of a set a key for every part of its sketch that has flipped bits.
    The last bit of a key tells odd bands from even ones.

    A part stands for a range of hashes. Its bits are too many to write down, so
    the codes of the flipped ones are combined by XOR. Parts without any flipped bit
    say nothing about a set. There are as many spare parts as such empty ones are
    likely; a set with more of them gives keys for those too.
    """
    for band in bands(len(hashes), percent):
        needed = needed_parts(band, percent)
        spare = 2 + needed // 20
        parts = needed + spare
        edges = (np.arange(parts, dtype=np.float64) * (2.0**64 / parts)).astype(np.uint64)
        starts = np.searchsorted(hashes, edges)
        filled = np.diff(starts, append=len(hashes)) > 0
        values = np.zeros(parts, np.uint64)
        values[filled] = np.bitwise_xor.reduceat(hashes, starts[filled])
        keys = mix(mix(values + np.uint64(band)) + np.arange(parts, dtype=np.uint64))
        keys = (keys & ~np.uint64(1)) | np.uint64(band % 2)
        yield keys if parts - np.count_nonzero(values) > spare else keys[values != 0]


def sketch(hashes: np.ndarray, bits: int = SKETCH_BITS) -> np.ndarray:
    """``bits`` bits in numbers of 64, one flipped for every shingle."""
    flips = np.bincount((hashes % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


def wide_sketch(hashes: np.ndarray) -> np.ndarray:
    """A sketch with two to four bits for each shingle, so that those of large sets
    tell them apart too."""
    return sketch(hashes, max(SKETCH_BITS, 2 << len(hashes).bit_length()))


def flipped(a: np.ndarray, b: np.ndarray) -> int:
    """Bits in which two sketches of unsigned numbers differ; the wider one is folded
    to the other's width."""
    while len(a) != len(b):
        a, b = sorted((a, b), key=len)
        b = b[: len(b) // 2] ^ b[len(b) // 2 :]
    return int(np.bitwise_count(a ^ b).sum(dtype=np.int64))


def _sets(batch: pa.RecordBatch, k: int, column: str = "text") -> Iterator[np.ndarray]:
    return (shingles(words, k) for words in hash_texts((text.as_py() for text in batch[column]), lower=True))


def _describe(k: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sets = zip(*[(len(s), set_id(s)) for s in _sets(batch, k)], strict=True) if len(batch) else ((), ())
            yield pa.RecordBatch.from_arrays([batch["doc"], batch["tie"], pa.array(sizes, pa.int64()), pa.array(sets, pa.int64())], ["doc", "tie", "size", "set"])

    return work


def _keys(k: int, percent: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()  # equal sets of a task give their keys once
        for batch in batches:
            sets, keys = [], []
            for hashes in _sets(batch, k):
                # Smaller sets are only similar if they are equal.
                if most_apart(len(hashes), 100 * len(hashes) // percent, percent) < 1 or (own := set_id(hashes)) in seen:
                    continue
                seen.add(own)
                for found in part_keys(hashes, percent):
                    keys.append(found.view(np.int64))
                    sets.append(np.full(len(found), own))
            empty = np.empty(0, np.int64)
            yield pa.RecordBatch.from_pydict({"key": np.concatenate([empty, *keys]), "set": np.concatenate([empty, *sets])})

    return work


def _sketches(k: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(sketch(s), wide_sketch(s).tobytes()) for s in _sets(batch, k)]
            short, wide = pa.array([f[0] for f in found], pa.list_(pa.int64())), pa.array([f[1] for f in found], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("set", "size", "text")), short, wide], ["set", "size", "text", "sketch", "wide"])

    return work


def _needs(percent: int):
    """How many parts each set must share, for each of its bands."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(own, band % 2, shared_parts(size, band, percent)) for own, size in zip(batch["set"].to_pylist(), batch["size"].to_pylist(), strict=True) for band in bands(size, percent)]
            columns = list(zip(*rows, strict=True)) or [()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["set", "odd", "least"])

    return work


def _close(percent: int):
    """Of pairs with both wide sketches, those that these can't rule out."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = [[np.frombuffer(w.as_buffer(), np.uint64) for w in batch[c]] for c in ("wide_a", "wide_b")]
            differ = np.array([flipped(a, b) for a, b in zip(*sketches, strict=True)], np.int64)
            passed = differ <= most_apart(batch["size_a"].to_numpy(), batch["size_b"].to_numpy(), percent)
            yield batch.select(["a", "b"]).filter(pa.array(passed, pa.bool_()))

    return work


def _similar(k: int, percent: int):
    """Of pairs with both texts, those similar enough."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passed = []
            for a, b in zip(_sets(batch, k, "text_a"), _sets(batch, k, "text_b"), strict=True):
                common = len(np.intersect1d(a, b, assume_unique=True))
                passed.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(passed, pa.bool_()))

    return work


def _compare(rows: pa.Table, percent: int) -> pa.RecordBatch:
    """Pairs of sets in the same unit that are still apart and that their sketches
    can't rule out. ``rows`` are sorted by unit. Each is compared with the one that
    follows at distance 1, 2, ..., for all units at a time."""
    unit, side, sets, component, size = (rows[c].to_numpy() for c in ("unit", "side", "set", "component", "size"))
    sketches = rows["sketch"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(rows), -1)
    found = [np.empty((0, 2), np.int64)]
    at = np.arange(len(rows))
    for distance in range(1, len(rows)):
        at = at[: np.searchsorted(at, len(rows) - distance)]
        at = at[unit[at] == unit[at + distance]]
        if not len(at):
            break
        left = at[(component[at] != component[at + distance]) & ((side[at] < 0) | (side[at] != side[at + distance]))]
        right = left + distance
        differ = np.bitwise_count(sketches[left] ^ sketches[right]).sum(1, dtype=np.int64)
        close = differ <= most_apart(size[left], size[right], percent)
        found.append(np.column_stack([sets[left[close]], sets[right[close]]]))
    pairs = np.unique(np.sort(np.concatenate(found), axis=1), axis=0)
    return pa.RecordBatch.from_pydict({"a": pairs[:, 0], "b": pairs[:, 1]})


def _compare_units(percent: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([held, rows]) if held is not None else rows
            unit = rows["unit"].to_numpy()
            whole = int(np.searchsorted(unit, unit[-1])) if len(unit) else 0  # the last unit may go on
            yield _compare(rows.slice(0, whole), percent)
            held = rows.slice(whole)
        if held is not None:
            yield _compare(held, percent)

    return work


def _verify(pairs: DataFrame, texts: DataFrame, k: int, percent: int) -> DataFrame:
    """The pairs (a, b) of sets that are similar enough; sketches go first."""
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("set").alias(side), F.col("wide").alias(f"wide_{side}"), F.col("size").alias(f"size_{side}")), side)
    pairs = pairs.mapInArrow(_close(percent), "a long, b long")
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("set").alias(side), F.col("text").alias(f"text_{side}")), side)
    return pairs.mapInArrow(_similar(k, percent), "a long, b long")


def _groups(texts: DataFrame, k: int, percent: int) -> DataFrame:
    """Sets (``set``) that share a part (``key``) with another one. The keys are dealt
    out once, for the count and the join."""
    dealt = texts.mapInArrow(_keys(k, percent), "key long, set long").repartition("key")
    return _shared(dealt).distinct()


def _shared(groups: DataFrame) -> DataFrame:
    """Without the keys that only one set has."""
    shared = groups.groupBy("key").agg(F.min("set").alias("x"), F.max("set").alias("y")).where("x < y")
    return groups.join(shared.select("key"), "key")


def _promising(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows of sets that share enough parts to be similar to another. Leaving some
    out can leave others with too few, so it is done twice."""
    needs = cut_lineage(sets.select("set", "size").mapInArrow(_needs(percent), "set long, odd long, least long"))
    odd = F.pmod("key", F.lit(2)).alias("odd")
    for _ in range(2):
        counts = groups.groupBy("set", odd).count()
        enough = counts.join(needs, ["set", "odd"]).where("count >= least").select("set", "odd")
        groups = cut_lineage(_shared(groups.select("*", odd).join(enough, ["set", "odd"]).select("key", "set")))
    return groups


def _hub_pairs(groups: DataFrame) -> DataFrame:
    """Each set with one other: of the sets that share the most parts overall in one of
    its groups, the one it shares the most with."""
    fame = groups.join(groups.groupBy("key").agg(F.count("set").alias("n")), "key").groupBy("set").agg(F.sum("n").alias("fame"))
    hubs = groups.join(fame, "set").groupBy("key").agg(F.max(F.struct("fame", "set")).alias("hub")).select("key", F.col("hub.set").alias("hub"))
    pairs = groups.join(hubs, "key").where("set <> hub").groupBy("set", "hub").count()
    pairs = pairs.groupBy("set").agg(F.max(F.struct("count", "hub")).alias("best")).select("set", F.col("best.hub").alias("hub"))
    return pairs.select(F.least("set", "hub").alias("a"), F.greatest("set", "hub").alias("b")).distinct()


def _pairs_apart(groups: DataFrame, texts: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a part, aren't connected yet and may be similar.

    A group of up to BLOCK sets is a unit of work. A larger one is cut into blocks, and
    only the sets outside its largest component are compared with all blocks.
    """
    placed = groups.join(components.withColumnRenamed("node", "set"), "set", "left").withColumn("component", F.coalesce("component", "set"))
    parts = placed.groupBy("key", "component").count().groupBy("key").agg(F.sum("count").alias("n"), F.max(F.struct("count", "component")).alias("most"))
    split = parts.where("n > most.count").select(
        "key", F.ceil(F.col("n") / BLOCK).alias("blocks"), F.ceil((F.col("n") - F.col("most.count")) / BLOCK).alias("shares"), F.col("most.component").alias("largest"),
    )

    def units(side: int, own: Column, others: str, at: str) -> Column:
        """The units of a row: its own place on one axis and all on the other."""
        places = F.sequence(F.lit(0).cast("long"), F.col(others) - 1)
        return F.transform(places, lambda i: F.struct((own if at == "block" else i).alias("block"), (i if at == "block" else own).alias("share"), F.lit(side).alias("side")))

    number = F.xxhash64("set")
    as_block, as_share = units(0, F.pmod(number, "blocks"), "shares", "block"), units(1, F.pmod(number, "shares"), "blocks", "share")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("block"), F.lit(0).cast("long").alias("share"), F.lit(-1).alias("side")))
    own = F.when(F.col("blocks") == 1, whole).when(F.col("component") == F.col("largest"), as_block).otherwise(F.concat(as_block, as_share))
    rows = placed.join(split, "key").select("key", "set", "component", F.explode(own).alias("u"))
    rows = rows.select(F.xxhash64("key", "u.block", "u.share").alias("unit"), F.col("u.side").alias("side"), "set", "component")
    rows = rows.join(texts.select("set", "size", "sketch"), "set").repartition("unit").sortWithinPartitions("unit")
    return rows.mapInArrow(_compare_units(percent), "a long, b long").distinct()


def _linked(docs: DataFrame, k: int, percent: int) -> DataFrame:
    """``doc``, ``tie`` (a hash of the text) and ``size`` for each row of ``docs``, and
    ``first``, the smallest (doc, tie) that links lead to; null without shingles."""
    spark = docs.sparkSession
    own = docs.select(F.col("doc_id").cast("long").alias("doc"), F.xxhash64("text").alias("tie"), F.col("text").cast("binary").alias("text"))
    described = cut_lineage(own.mapInArrow(_describe(k), "doc long, tie long, size long, set long"))
    named = own.where("doc is not null and text is not null")
    groups = cut_lineage(_groups(named.select("text"), k, percent))

    # One text for each set that shares a part, written down as it is read often.
    first = described.where("doc is not null").groupBy("set").agg(F.min(F.struct("doc", "tie", "size")).alias("first")).select("set", "first.*")
    groups = _promising(groups, first.join(groups.select("set").distinct(), "set"), percent)
    wanted = cut_lineage(first.join(groups.select("set").distinct(), "set"))
    texts = named.join(sent_if_small(wanted), ["doc", "tie"]).select("set", "size", "text")
    folder = work_dir(spark, "near-duplicate-texts")
    texts.mapInArrow(_sketches(k), "set long, size long, text binary, sketch array<long>, wide binary").write.mode("overwrite").parquet(folder)
    texts = spark.read.parquet(folder)

    links = cut_lineage(_verify(_hub_pairs(groups), texts, k, percent))
    components = connected_components(links)
    late = cut_lineage(_verify(_pairs_apart(groups, texts, components, percent), texts, k, percent))
    components = connected_components(components.select(F.col("node").alias("a"), F.col("component").alias("b")).union(late))

    grouped = described.join(components.withColumnRenamed("node", "set"), "set", "left").withColumn("group", F.coalesce("component", "set"))
    first = grouped.where("size > 0 and doc is not null").groupBy("group").agg(F.min(F.struct("doc", "tie")).alias("first"))
    return grouped.join(first, "group", "left").select("doc", "tie", "size", F.when(F.col("size") > 0, F.col("first")).alias("first"))


def near_duplicates(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``
    (doc_id, text).

    Documents whose sets of ``k``-word shingles have a Jaccard similarity of at
    least ``percent`` / 100 are linked, and ``component_id`` is the smallest id that
    links lead to. Words are separated by ASCII white space; A-Z equal a-z. A text
    of fewer words is one shingle. Null texts and texts without words have no
    shingles and are linked with nothing. Rows without an id aren't compared and
    get no component. Repeated rows stay repeated; other columns are ignored.
    """
    component = F.when(F.col("doc").isNotNull(), F.coalesce("first.doc", "doc"))
    return _linked(docs, k, percent).select(F.col("doc").alias("doc_id"), F.col("size").alias("n_shingles"), component.alias("component_id"))


def drop_near_duplicates(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """One row of ``docs`` for each group that ``near_duplicates`` links: the one with
    the smallest id.

    Rows that share an id are judged each by its own text. Those with the same text
    as well are one document, of which the smallest row stays. Rows without an id
    aren't compared and all stay.
    """
    own = F.struct("doc", "tie")
    counted = _linked(docs, k, percent).where("doc is not null").groupBy("doc", "tie").agg(F.count(F.lit(1)).alias("n"), F.min("first").alias("first"))
    stays = F.coalesce(F.col("first") == own, F.lit(True))
    marked = cut_lineage(counted.select(F.col("doc").alias("_doc"), F.col("tie").alias("_tie"), "n", stays.alias("stays")).where("n > 1 or not stays"))
    keyed = docs.withColumns({"_doc": F.col("doc_id").cast("long"), "_tie": F.xxhash64("text")})
    single = keyed.join(sent_if_small(marked.select("_doc", "_tie")), ["_doc", "_tie"], "left_anti").select(docs.columns)
    repeated = keyed.join(sent_if_small(marked.where("stays").select("_doc", "_tie")), ["_doc", "_tie"])
    return single.union(repeated.groupBy("_doc", "_tie").agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*"))
