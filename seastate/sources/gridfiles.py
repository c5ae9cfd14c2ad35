"""Dense grid files: exceedance rows packed into arrays, one file per variable and
month, and back.

A file is a NumPy ``.npz`` archive whose arrays are slices of some days each, named
``<first day>/count`` and so on. Writers and readers hold a slice at a time, however
many days or files there are, and a large file is read by several tasks. Other formats
can be used by passing another encoder and decoder. Files are opened with ``pyarrow.fs``.
"""

from __future__ import annotations

import sys
import uuid
import zipfile
from collections.abc import Callable, Iterator
from itertools import groupby
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..functions.expressions import exceedance_file_name, nan_to_null
from ..session import cut_lineage, qualified
from .tables import dealt

# Ship the encoder and decoder to Python workers by value, so executors need
# numpy, pandas and pyarrow but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Write the rows of a file, which come in slices of whole days, to an open file.
Encoder = Callable[[Iterator[pd.DataFrame], BinaryIO], None]
#: The rows of one of several parts of an open file.
Decoder = Callable[[BinaryIO, int, int], Iterator[pd.DataFrame]]

ROWS = "variable string, threshold double, cell_id long, lat double, lon double, date date, exceed_count long"
WRITTEN = (
    "variable string, year int, month int, path string, n_rows long, n_thresholds int, n_lat int, n_lon int, n_days int, n_values long, file_name string"
)
#: Bytes of a file that one task reads.
PART_BYTES = 64 << 20
#: Parts that one task reads one after another, on average.
PARTS_PER_TASK = 4
#: Rows of a slice; a day with more is one slice.
SLICE_ROWS = 1 << 20


def _place(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path that Spark gave, and the path there. Such paths
    aren't encoded like addresses, so signs in file names stay as they are."""
    return fs.FileSystem.from_uri(quote(path, safe=":/@"))


def _timestep(variable):
    expr = F.lit(None).cast("int")
    for v, minutes in config.TIMESTEP_MINUTES.items():
        expr = F.when(variable == v, F.lit(minutes)).otherwise(expr)
    return expr


def encode(slices: Iterator[pd.DataFrame], file: BinaryIO) -> None:
    """Each slice as a dense array ``count[threshold, day, lat, lon]`` with its axes and
    a ``present`` mask; NULL counts are NaN inside the mask."""
    with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as archive:
        for pdf in slices:
            pdf = pdf.assign(day=pdf["date"].to_numpy().astype("datetime64[D]"))
            (thr, it), (day, iday), (lat, iy), (lon, ix) = (np.unique(pdf[c], return_inverse=True) for c in ("threshold", "day", "lat", "lon"))
            count = np.full((len(thr), len(day), len(lat), len(lon)), np.nan)
            count[it, iday, iy, ix] = pdf["exceed_count"].astype("float64")
            present = np.zeros(count.shape, bool)
            present[it, iday, iy, ix] = True
            cell = np.full(count.shape[2:], -1, np.int64)
            cell[iy, ix] = pdf["cell_id"]
            day = day.astype("datetime64[D]")
            arrays = {"threshold": thr, "day": day, "lat": lat, "lon": lon, "cell_id": cell, "present": present, "count": count, "variable": np.array(pdf["variable"].iloc[0])}
            for name, array in arrays.items():
                with archive.open(f"{day[0]}/{name}.npy", "w", force_zip64=True) as out:
                    np.lib.format.write_array(out, array)


def decode(file: BinaryIO, part: int = 0, parts: int = 1) -> Iterator[pd.DataFrame]:
    """The rows of every ``parts``-th slice, exactly as they were encoded."""
    archive = np.load(file)
    for first in sorted({name.split("/")[0] for name in archive.files})[part::parts]:
        it, iday, iy, ix = np.nonzero(archive[f"{first}/present"])
        counts = archive[f"{first}/count"][it, iday, iy, ix]
        yield pd.DataFrame(
            {
                "variable": str(archive[f"{first}/variable"]),
                "threshold": archive[f"{first}/threshold"][it],
                "cell_id": archive[f"{first}/cell_id"][iy, ix],
                "lat": archive[f"{first}/lat"][iy],
                "lon": archive[f"{first}/lon"][ix],
                "date": archive[f"{first}/day"][iday].astype(object),
                "exceed_count": pd.array(np.where(np.isnan(counts), None, counts), dtype="Int64"),
            }
        )


def _slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by file and date, regrouped to whole days of one file: as many as
    reach SLICE_ROWS."""
    waiting: list[pd.DataFrame] = []
    size, due = 0, SLICE_ROWS
    for batch in batches:
        for name, rows in batch.groupby("file_name", sort=False):
            if waiting and waiting[0]["file_name"].iloc[0] != name:
                yield pd.concat(waiting)
                waiting, size, due = [], 0, SLICE_ROWS
            waiting.append(rows)
            size += len(rows)
            if size >= due:
                held = pd.concat(waiting)
                last = held["date"] == held["date"].iloc[-1]  # it may go on
                if last.all():
                    waiting, due = [held], 2 * size
                else:
                    yield held[~last]
                    waiting, size, due = [held[last]], int(last.sum()), SLICE_ROWS
    if waiting:
        yield pd.concat(waiting)


def _writer(out_dir: str, encode: Encoder):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, root = _place(out_dir)
        for name, slices in groupby(_slices(batches), lambda rows: rows["file_name"].iloc[0]):
            found = {c: set() for c in ("threshold", "lat", "lon", "date")}
            row = {"n_rows": 0, "n_values": 0}

            def counted(slices=slices, found=found, row=row):
                for rows in slices:
                    for column, values in found.items():
                        values.update(rows[column].unique())
                    row |= {c: rows[c].iloc[0] for c in ("variable", "year", "month")}
                    row["n_rows"] += len(rows)
                    row["n_values"] += int(rows["exceed_count"].notna().sum())
                    yield rows

            folder, _, own = f"{root}/{name}.npz".rpartition("/")
            partial = f"{folder}/.{own}.{uuid.uuid4().hex}"  # readers skip hidden files
            filesystem.create_dir(folder, recursive=True)
            with filesystem.open_output_stream(partial) as file:
                encode(counted(), file)
            filesystem.move(partial, f"{folder}/{own}")
            counts = {f"n_{label}": len(found[c]) for label, c in (("thresholds", "threshold"), ("lat", "lat"), ("lon", "lon"), ("days", "date"))}
            yield pd.DataFrame([{**row, **counts, "path": f"{out_dir}/{name}.npz", "file_name": name}])

    return write


def _write_files(rows: DataFrame, out_dir: str, encode: Encoder) -> DataFrame:
    """Write a file for each ``file_name`` and return what was written. The rows of a
    file pass through one task slice by slice."""
    folder = qualified(rows.sparkSession, out_dir).rstrip("/")
    rows = dealt(rows.withColumns({"year": F.year("date"), "month": F.month("date")}), "file_name").sortWithinPartitions("file_name", "date")
    return cut_lineage(rows.mapInPandas(_writer(folder, encode), WRITTEN))


def export_grid_files(exceedance: DataFrame, out_dir: str, encode: Encoder = encode) -> tuple[DataFrame, DataFrame]:
    """Write one grid file per variable and month, in the format of ``encode``.

    Returns the manifest (one row per file with its distinct thresholds, latitudes,
    longitudes and days, non-null counts and name) and the paths written. Files are
    written under another name first, so a rerun replaces them whole.
    """
    name = exceedance_file_name(F.col("variable"), F.year("date"), F.month("date"), _timestep(F.col("variable")))
    rows = exceedance.select("variable", "threshold", "cell_id", "lat", "lon", "date", "exceed_count", name.alias("file_name"))
    written = _write_files(rows, out_dir, encode)
    manifest = written.select("variable", "year", "month", "n_thresholds", "n_lat", "n_lon", "n_days", "n_values", "file_name")
    return manifest, written.select("variable", "year", "month", "path", "n_rows")


def write_delivery_files(delivery: DataFrame, out_dir: str, encode: Encoder = encode) -> DataFrame:
    """Pack delivered exceedance into one array file per source file, variable and
    month; returns the files written (``WRITTEN``).

    ``out_dir`` should be a new folder for each run, so that no file of an earlier run
    is read with them.
    """
    rows = delivery.select(
        "variable", F.col("threshold").cast("double").alias("threshold"), "cell_id", "lat", "lon", F.to_date("time").alias("date"),
        nan_to_null("exceed_count").cast("long").alias("exceed_count"),
        F.concat_ws("/", F.concat(F.lit("source="), F.url_encode("source_file")), "variable", F.date_format("time", "yyyy-MM")).alias("file_name"),
    )
    return _write_files(rows, out_dir, encode)


def read_delivery_files(spark: SparkSession, folder: str, decode: Decoder = decode) -> DataFrame:
    """The delivered exceedance that ``write_delivery_files`` packed, with the
    source file of each row taken from its path."""
    source = F.url_decode(F.regexp_extract("path", r"/source=([^/]*)/", 1))
    return _unpacked(spark, folder, decode).select(
        "cell_id", "lat", "lon", "variable", F.col("threshold").cast("float").alias("threshold"),
        F.col("date").cast("timestamp_ntz").alias("time"), F.col("exceed_count").cast("float").alias("exceed_count"), source.alias("source_file"),
    )


def ingest_grid_files(spark: SparkSession, path: str, decode: Decoder = decode, part_bytes: int = PART_BYTES) -> DataFrame:
    """Rows (``ROWS``) of the array files below ``path`` or matching it. ``decode``
    turns a part of a file into rows, so files of any format can be read. Files above
    ``part_bytes`` are read in several parts."""
    return _unpacked(spark, path, decode, part_bytes).drop("path")


def _unpacked(spark: SparkSession, path: str, decode: Decoder, part_bytes: int = PART_BYTES) -> DataFrame:
    """The rows of each file with its ``path``. Spark only lists the files; tasks open
    them and read the slices of their part one by one."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "length")
    parts = files.withColumn("parts", F.greatest(F.lit(1), F.ceil(F.col("length") / part_bytes)).cast("int"))
    # The list of parts is tiny, so without a number Spark would give all of them to one task.
    tasks = -(-(parts.agg(F.sum("parts")).first()[0] or 1) // PARTS_PER_TASK)
    parts = parts.select("path", "parts", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")).repartition(tasks, "path", "part")

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for name, parts, part in pdf.itertuples(index=False):
                filesystem, place = _place(name)
                with filesystem.open_input_file(place) as file:
                    for rows in decode(file, part, parts):
                        yield rows.assign(path=name)

    return parts.mapInPandas(unpack, f"{ROWS}, path string")
