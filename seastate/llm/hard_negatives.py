"""Hard negatives for contrastive training, by exact search in cover trees.

For an anchor and one of its positives, a hard negative is a vector of another label
whose inner product with the anchor lies in a window below the positive's.

Each vector gets one more component that brings all to the same length. Ordered by
distance from an anchor they are then ordered by inner product too. Vectors near the
same pivot form shards of bounded size, and each shard is written down as a cover tree:
its levels are balls whose radius halves from one to the next. Centre and radius of a
ball bound the inner products of all vectors in it. A search opens the most promising
ball first, skips those outside its windows or behind what it has, and computes the
exact inner products in the rest. Every vector is in a tree, so nothing is missed.

Anchors are searched for in blocks of bounded size, each against all trees.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage, work_dir

#: Vectors in a tree, and the most pivots around which they are gathered.
SHARD, PIVOTS = 4096, 1024
#: Fewest vectors that make a ball, balls tried in a node, and levels of a tree.
BALL, TRIES, LEVELS = 16, 24, 8
#: Components of all anchors of a block.
BLOCK = 1 << 22

_TREE = "width int, ids binary, labels binary, points binary, kind string, centres binary, radii binary, spans binary, below binary"


def _normalised(vectors: DataFrame, scale: float) -> DataFrame:
    """``id``, ``label``, ``vec`` (integers) and ``square``, its squared length."""
    parts = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < math.inf))
    known = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    # Of rows that share an id, the smallest counts.
    rows = known.select(F.col("vec_id").cast("long").alias("id"), F.struct(F.col("label").cast("long").alias("label"), parts.alias("vec")).alias("row"))
    rows = rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")
    square = F.aggregate("vec", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    return rows.withColumn("square", square).where(F.col("square") < 2.0**62)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of ``width``; shorter ones end in zeros."""
    found = np.zeros((len(column), width), np.int64)
    lengths = column.value_lengths().to_numpy()
    found[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return found


def _levelled(points: np.ndarray, most: float) -> np.ndarray:
    """Vectors with one more component, after which all have the squared length ``most``."""
    points = points.astype(np.float64)
    rest = np.sqrt(np.maximum(0, most - np.einsum("ij,ij->i", points, points)))
    return np.column_stack([points, rest])


def cover(points: np.ndarray) -> tuple[np.ndarray, list[int], list[float], list[tuple[int, int]], list[tuple[int, int]]]:
    """A cover tree over ``points``: their order in it and for each node its centre, the
    radius around it, the range of the order it covers and the range of its children.

    The balls of a level have half the radius of those above, and each starts from a
    point that the others leave uncovered. What no ball of a useful size covers is a
    node too, and is tried again with smaller balls.
    """
    order = np.arange(len(points))

    def apart(at: np.ndarray, centre: int) -> np.ndarray:
        return np.sqrt(((points[at] - points[centre]) ** 2).sum(1))

    centres, radii, spans, below = [0], [float(apart(order, 0).max())], [(0, len(points))], [(0, 0)]
    todo = [(0, radii[0] / 2, 1)]
    while todo:
        node, reach, level = todo.pop()
        start, end = spans[node]
        if end - start < 2 * BALL or level > LEVELS or radii[node] == 0:
            continue
        rest, balls = order[start:end], []
        seeds = np.random.default_rng(level).permutation(rest)[:TRIES]
        for centre in (centres[node], *seeds.tolist()):
            if centre in rest:
                near = apart(rest, centre) <= reach
                if near.sum() >= BALL:
                    balls.append((centre, rest[near]))
                    rest = rest[~near]
        if not balls:
            todo.append((node, reach / 2, level + 1))
            continue
        if len(rest):
            balls.append((centres[node], rest))
        first = len(centres)
        for centre, own in balls:
            order[start : start + len(own)] = own
            centres.append(centre)
            radii.append(float(apart(own, centre).max()))
            spans.append((start, start + len(own)))
            below.append((0, 0))
            todo.append((len(centres) - 1, reach / 2, level + 1))
            start += len(own)
        below[node] = (first, len(centres))
    return order, centres, radii, spans, below


def _plant(width: int, most: float) -> Callable[[pa.Table], pa.Table]:
    """A row of _TREE from the vectors of a shard."""

    def work(shard: pa.Table) -> pa.Table:
        points = _matrix(shard["vec"].combine_chunks(), width)
        order, centres, radii, spans, below = cover(_levelled(points, most))
        kind = np.promote_types(np.min_scalar_type(points.min(initial=0)), np.min_scalar_type(-1 - points.max(initial=0)))
        row = {
            "width": width, "ids": shard["id"].to_numpy()[order].tobytes(), "labels": shard["label"].to_numpy()[order].tobytes(),
            "points": points[order].astype(kind).tobytes(), "kind": kind.str, "centres": points[centres].astype(kind).tobytes(),
            "radii": np.array(radii).tobytes(), "spans": np.array(spans).tobytes(), "below": np.array(below).tobytes(),
        }
        return pa.Table.from_pylist([row], pa.schema([("width", pa.int32()), *((n, pa.string() if n == "kind" else pa.binary()) for n in list(row)[1:])]))

    return work


def _index(rows: DataFrame, size: int, width: int, most: float) -> DataFrame:
    """Cover trees that hold all ``rows``, written to the shared work folder."""
    spark = rows.sparkSession
    pivots = rows.orderBy(F.xxhash64("id"), "id").limit(min(PIVOTS, max(1, size // SHARD))).select("vec").toArrow()
    pivots = _levelled(_matrix(pivots["vec"].combine_chunks(), width), most)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = (_levelled(_matrix(batch["vec"], width), most) @ pivots.T).argmax(1) if len(batch) else []
            yield batch.append_column("cell", pa.array(near, pa.int32()))

    placed = rows.select("id", "label", "vec").mapInArrow(place, "id long, label long, vec array<long>, cell int")
    crowds = placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / SHARD).alias("parts"))  # a row for each pivot
    dealt = placed.join(F.broadcast(crowds), "cell").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    folder = work_dir(spark, "cover-trees")
    trees = dealt.groupBy("cell", "part").applyInArrow(_plant(width, most), _TREE)
    trees.write.mode("overwrite").parquet(folder)
    return spark.read.schema(_TREE).parquet(folder)


class _Tree:
    """A row of _TREE, ready for searches; ``exact`` is a type that holds every score."""

    def __init__(self, row: dict, exact: type):
        width, kind = row["width"], np.dtype(row["kind"])
        self.ids, self.labels = (np.frombuffer(row[c], np.int64) for c in ("ids", "labels"))
        self.points, self.centres = (np.frombuffer(row[c], kind).reshape(-1, width).astype(exact) for c in ("points", "centres"))
        self.radii = np.frombuffer(row["radii"])
        self.spans, self.below = (np.frombuffer(row[c], np.int64).reshape(-1, 2) for c in ("spans", "below"))

    def search(self, anchor: np.ndarray, wanted: Callable[[float, float], bool], take: Callable[[np.ndarray, np.ndarray, np.ndarray], None]) -> None:
        """Give ``take`` ids, labels and scores of all vectors in balls that may hold
        ``wanted`` scores (least, greatest), those with the greatest first."""
        middle = (self.centres @ anchor).astype(np.float64)
        length = math.sqrt(float((anchor.astype(np.float64) ** 2).sum()))
        # Bounds are rounded outwards.
        spread = self.radii * length * (1 + 1e-9) + 1e-9 * np.abs(middle) + 1e-6
        least, greatest = (middle - spread).tolist(), (middle + spread).tolist()
        heap = [(-greatest[0], 0)]
        while heap:
            _, node = heapq.heappop(heap)
            if not wanted(least[node], greatest[node]):
                continue
            first, end = self.below[node].tolist()
            if first < end:
                for child in range(first, end):
                    heapq.heappush(heap, (-greatest[child], child))
            else:
                own = slice(*self.spans[node].tolist())
                take(self.ids[own], self.labels[own], (self.points[own] @ anchor).astype(np.int64))


class _Best:
    """The ``most`` greatest scores in a window, ties by smaller id."""

    def __init__(self, most: int, low: float = -math.inf, high: float = math.inf):
        self.most, self.low, self.high = most, low, high
        self.ids = self.scores = np.empty(0, np.int64)

    def wanted(self, least: float, greatest: float) -> bool:
        return least <= self.high and greatest >= self.low

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        fits = (scores >= self.low) & (scores <= self.high)
        ids, scores = np.concatenate([self.ids, ids[fits]]), np.concatenate([self.scores, scores[fits]])
        if len(ids) > self.most:
            last = np.partition(scores, -self.most)[-self.most]
            ids, scores = ids[scores >= last], scores[scores >= last]
        order = np.lexsort((ids, -scores))[: self.most]
        self.ids, self.scores = ids[order], scores[order]
        if len(ids) >= self.most:
            self.low = max(self.low, int(self.scores[-1]))  # an equal score can still win by its id


def _find(trees: DataFrame, anchors: pa.Table, width: int, exact: type, most: int, same: bool) -> DataFrame:
    """The ``most`` best vectors of each task for every row of ``anchors`` (id, label,
    vec) and each of its ``windows``, if it has any: ``anchor``, its window's number,
    ``id`` and ``score``. They have the anchor's label if ``same``, else another."""
    points = _matrix(anchors["vec"].combine_chunks(), width).astype(exact)
    ids, labels = anchors["id"].to_pylist(), anchors["label"].to_pylist()
    windows = anchors["windows"].to_pylist()
    sent = trees.sparkSession.sparkContext.broadcast((points, ids, labels, windows))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points, ids, labels, windows = sent.value
        found = [[_Best(most, w["low"], w["high"]) for w in own] for own in windows]
        for batch in batches:
            for row in range(len(batch)):
                tree = _Tree(batch.slice(row, 1).to_pylist()[0], exact)
                for anchor, label, point, best in zip(ids, labels, points, found, strict=True):

                    def take(near: np.ndarray, kinds: np.ndarray, scores: np.ndarray, anchor=anchor, label=label, best=best) -> None:
                        fits = (kinds == label) & (near != anchor) if same else kinds != label
                        fits &= scores >= min(b.low for b in best)
                        for b in best if fits.any() else ():
                            b.add(near[fits], scores[fits])

                    tree.search(point, lambda least, greatest, best=best: any(b.wanted(least, greatest) for b in best), take)
        for anchor, best in zip(ids, found, strict=True):
            for window, b in enumerate(best):
                if len(b.ids):
                    yield pa.RecordBatch.from_pydict({"anchor": np.full(len(b.ids), anchor), "window": np.full(len(b.ids), window), "id": b.ids, "score": b.scores})

    return trees.mapInArrow(work, "anchor long, window long, id long, score long")


def _ranked(found: DataFrame, most: int) -> DataFrame:
    """The best of all tasks."""
    place = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= most)


def _hundredth(number: Column) -> Column:
    """A hundredth of a whole number, rounded down."""
    return ((number - F.pmod(number, F.lit(100))) / 100).cast("long")


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90), scale: float = 256
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score`` for rows of ``vectors`` (vec_id, embedding, label).

    Components are multiplied by ``scale`` and rounded down, so scores (inner products
    with the anchor) are exact integers. The greatest come first, ties by smaller id.
    Anchors are the rows for which ``is_anchor``, a condition on ``vec_id``, holds. Their
    positives are the first ``positives`` others of the same label. The negatives of each
    are the first ``negatives`` of other labels whose score is within ``window``, in
    percent of the positive's.

    Rows without an id, label or vector, with a null or non-finite component, or too long
    for 64-bit scores take no part. Of rows that share an id, the one with the smallest
    label and vector counts. Shorter vectors end in zeros. Without anchors or other rows
    there are no results. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = cut_lineage(_normalised(vectors, scale))
    size, width, most = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vec")), F.lit(0)), F.coalesce(F.max("square"), F.lit(0.0))).first()
    exact = np.float64 if most < 2.0**52 else np.int64
    anchors = rows.withColumnRenamed("id", "vec_id").where(is_anchor).withColumnRenamed("vec_id", "id").select("id", "label", "vec")
    blocks = -(-anchors.count() * max(1, width) // BLOCK)
    columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not blocks:
        return spark.createDataFrame([], columns)
    trees = _index(rows, size, width, most)
    folder = work_dir(spark, "hard-negatives")
    everything = F.array(F.struct(F.lit(-math.inf).alias("low"), F.lit(math.inf).alias("high")))
    for block in range(blocks):
        own = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)
        near = cut_lineage(_ranked(_find(trees, own.withColumn("windows", everything).toArrow(), width, exact, positives, True), positives))
        # The whole numbers within the window; below a negative positive there are none.
        low, high = -_hundredth(F.col("score") * -window[0]), _hundredth(F.col("score") * window[1])
        spans = near.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("rank", low.alias("low"), high.alias("high")))).alias("windows"))
        searched = own.join(spans.withColumnRenamed("anchor", "id"), "id").toArrow()
        if len(searched):
            far = _ranked(_find(trees, searched, width, exact, negatives, False), negatives)
            pairs = near.select("anchor", (F.col("rank") - 1).cast("long").alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
            found = far.join(pairs, ["anchor", "window"])
            found.select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")).write.mode("append").parquet(folder)
    return spark.read.schema(columns).parquet(folder)
