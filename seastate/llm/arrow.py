"""Column functions that run in Python on Arrow batches, and a checked broadcast."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type


def text_udf(fields: dict[str, pa.DataType], prepare: Callable[[], Callable[[Iterable[bytes | None]], Iterable[tuple]]]) -> Callable[[Column], Column]:
    """A column function from a text to a struct of ``fields``.

    ``prepare`` runs once per task and returns the function that does the work.
    That function gets the texts of a batch as UTF-8 bytes (None for a null
    text) and yields the struct's values, text by text.
    """
    kind = pa.struct(list(fields.items()))

    def work(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        of_texts = prepare()
        for batch in batches:
            rows = list(of_texts(text.as_py() for text in batch))
            columns = [[row[i] for row in rows] for i in range(len(fields))]
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, fields.values(), strict=True)], fields=list(kind))

    # Spark reads the types to tell that the function works on whole partitions.
    work.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    udf = F.arrow_udf(work, from_arrow_type(kind))
    return lambda text: udf(text.cast("binary"))


def sent_if_small(rows: DataFrame, most: int = 1_000_000) -> DataFrame:
    """Have every executor get all of ``rows`` for a join, if they are counted to be
    ``most`` or fewer; beyond that Spark chooses how to join."""
    return F.broadcast(rows) if rows.count() <= most else rows
