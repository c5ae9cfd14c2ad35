"""Connected zones of grid cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.expressions import level_array
from ..session import cut_lineage
from .grid import axis_table, neighbours


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``least``, the smallest node it is linked with through any
    chain, for every node of ``links`` (a, b).

    In each round all larger neighbours of a node, then all its other neighbours,
    move to the smallest neighbour. The links never grow in number, and long
    winding zones take a number of rounds that grows with the logarithm of their
    length.
    """
    links = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    state = None
    while (found := links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()) != state:
        state = found
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("least"))
        moved = larger.join(lowest, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        links = cut_lineage(moved.where("a <> b").distinct())
    return links.select(F.col("a").alias("node"), F.col("b").alias("least"))


def workable_zones(stats: DataFrame, levels: Sequence[float] = config.SERVICE_LEVELS) -> DataFrame:
    """Zones of neighbouring cells whose share of suitable days reaches a level.

    ``stats`` holds ``source, criterion, month, cell_id, lat, lon, fraction``; each
    source has its own grid. Cells are neighbours along an axis one grid step apart,
    not diagonally. ``zone`` is the smallest ``cell_id`` of the zone and
    ``zone_cells`` its size. A cell without qualifying neighbours is a zone.
    """
    keys = ["source", "criterion", "month"]
    stats = cut_lineage(stats.select(*keys, "cell_id", "lat", "lon", "fraction"))
    known = stats.where(F.col("fraction").isNotNull())
    links = None
    # A handful of sources, each with a grid of its own.
    for (source,) in stats.select("source").distinct().collect():
        cells = stats.where(F.col("source") == source).select("cell_id", "lat", "lon").distinct()
        own = known.where(F.col("source") == source)
        for axis, other in (("lon", "lat"), ("lat", "lon")):
            next_to = neighbours(axis_table(cells, axis), axis)
            a = own.select(*keys, other, F.col(axis).alias("ca"), F.col("cell_id").alias("cell_a"), F.col("fraction").alias("fa"))
            b = own.select(*keys, other, F.col(axis).alias("cb"), F.col("cell_id").alias("cell_b"), F.col("fraction").alias("fb"))
            found = a.join(next_to, "ca").join(b, [*keys, other, "cb"])
            found = found.select(*keys, "cell_a", "cell_b", F.least("fa", "fb").alias("fraction"))
            links = found if links is None else links.unionByName(found)

    def at_levels(rows: DataFrame) -> DataFrame:
        reached = F.filter(level_array(levels), lambda level: F.col("fraction") >= level)
        return rows.withColumn("level", F.explode(reached))

    if links is None:
        return at_levels(known).select(*keys, "level", "cell_id", "lat", "lon", F.col("cell_id").alias("zone"), F.lit(1).cast("bigint").alias("zone_cells"))

    def node(cell: str) -> Column:
        return F.struct(*keys, "level", F.col(cell).alias("cell_id"))

    linked = smallest_reachable(at_levels(links).select(node("cell_a").alias("a"), node("cell_b").alias("b")))
    linked = linked.select("node.*", F.col("least.cell_id").alias("zone"))
    cells = at_levels(known).join(linked, [*keys, "level", "cell_id"], "left").withColumn("zone", F.coalesce("zone", "cell_id"))
    sizes = cells.groupBy(*keys, "level", "zone").agg(F.count_distinct("cell_id").alias("zone_cells"))
    return cells.join(sizes, [*keys, "level", "zone"]).select(*keys, "level", "cell_id", "lat", "lon", "zone", "zone_cells")
