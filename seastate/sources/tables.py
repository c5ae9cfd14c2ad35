"""Input tables read with declared schemas."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from .. import schemas
from ..functions.expressions import nan_to_null


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table by name, with its declared schema; columns missing
    from a delivered file read as NULL."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_files(spark: SparkSession, paths: Sequence[str], name: str) -> DataFrame:
    """Delivered files of one table, or folders of them, concatenated in one
    scan. Repeated rows are kept, the auxiliary ``valid_time`` column is dropped
    where a file has it, and NaN becomes NULL."""
    files = spark.read.schema(schemas.TABLES[name]).option("recursiveFileLookup", "true").parquet(*paths)
    floats = {field.name: nan_to_null(field.name) for field in files.schema if field.dataType.typeName() == "float"}
    return drop_auxiliary(files).withColumns(floats)


def literal_rows(spark: SparkSession, columns: Sequence[tuple[str, str]], rows: Sequence[Sequence]) -> DataFrame:
    """A small table of literal rows: rules, labels, spines."""
    return spark.createDataFrame([tuple(r) for r in rows], ", ".join(f"{n} {t}" for n, t in columns))


#: Rows that a task sorts or groups at a time, roughly: a few hundred MB.
ROWS_PER_TASK = 500_000


#: Arrow batches whose rows are gathered at a time.
BATCHES_AT_ONCE = 50


def _gather(series: Sequence[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while some := list(islice(batches, BATCHES_AT_ONCE)):
            rows = pa.Table.from_batches(some)
            same = [name for name in rows.column_names if name not in series]
            lists = rows.group_by(same, use_threads=False).aggregate([(name, "list") for name in series])
            yield from lists.rename_columns([*same, *series]).to_batches()

    return work


def gathered(df: DataFrame, series: Sequence[str]) -> DataFrame:
    """``df`` with neighbouring rows that differ only in ``series`` as one row, in which
    these columns are lists. Rows are compared within a bounded stretch of a partition, so
    several rows may be left for the same values."""
    same = [field for field in df.schema if field.name not in series]
    lists = [StructField(name, ArrayType(df.schema[name].dataType)) for name in series]
    return df.mapInArrow(_gather(tuple(series)), StructType([*same, *lists]))


def dealt(df: DataFrame, *keys: str, rows: int | None = None, series: Sequence[str] = ()) -> DataFrame:
    """``df`` hash-partitioned by ``keys``, with about ``ROWS_PER_TASK`` rows in each
    partition or fewer. ``rows`` is the number of rows or a bound of it; without it they are
    counted.

    Spark joins small partitions by their compressed size. Long series of equal counts
    compress to less than a byte a row, so a task would get any number of them.

    For the same reason a task may read any number of rows from a part of a file. Spark
    holds them all in memory to sort them by partition, unless the partitions are few.
    ``series`` names the columns that change from row to row, such as time and value: the
    rows then move as lists of these, which take a fraction of the memory.
    """
    tasks = -(-(df.count() if rows is None else rows) // ROWS_PER_TASK)
    if tasks <= 1:
        return df.repartition(*keys)
    conf = df.sparkSession.conf
    # With fewer partitions than other shuffles, a join would deal the rows once more.
    tasks = max(tasks, int(conf.get("spark.sql.shuffle.partitions")))
    if not series or tasks <= int(conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")):
        return df.repartition(tasks, *keys)
    same = [name for name in df.columns if name not in series]
    lists = gathered(df, series).repartition(tasks, *keys)
    return lists.select(*same, F.inline(F.arrays_zip(*series))).select(*df.columns)


def drop_auxiliary(df: DataFrame) -> DataFrame:
    """Drop the ``valid_time`` column that only some delivered files carry;
    a no-op when it is absent."""
    return df.drop("valid_time")


def scan_observations(wind: DataFrame, ice: DataFrame) -> DataFrame:
    """Raw wind and ice fields as one long table of observations.

    One row per wind sample and two per daily ice row (thickness and
    concentration), values widened to double with NaN as NULL. Nothing is
    de-duplicated: repeated input rows stay repeated.
    """
    w = drop_auxiliary(wind).select(
        "variable", "cell_id", "lat", "lon", "ts", F.col("value").cast("double").alias("value")
    )
    i = ice.unpivot(
        ["cell_id", "lat", "lon", "ts"], ["avg_sithick", "avg_siconc"], "variable", "value"
    ).select("variable", "cell_id", "lat", "lon", "ts", F.col("value").cast("double").alias("value"))
    out = w.unionByName(i)
    return out.withColumn("value", F.when(F.isnan("value"), None).otherwise(F.col("value")))
