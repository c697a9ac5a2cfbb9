"""Small helpers for functions over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

from cairn.session import shared_dir

#: Characters of text handled together; longer texts make a slice of their own.
SLICE_CHARS = 1_500_000


def text_slices(batches: Iterator[pa.RecordBatch], column: int = 1) -> Iterator[pa.RecordBatch]:
    """The batches cut so that a slice holds about SLICE_CHARS of text at most."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends, start = np.cumsum(lengths.to_numpy(zero_copy_only=False)), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_CHARS, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def texts_of(batch: pa.RecordBatch, column: int = 1) -> list[str]:
    """The texts of a batch; null counts as empty."""
    return [t or "" for t in batch.column(column).to_pylist()]


def cut(df: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder and read from there."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def fresh(df: DataFrame, name: str) -> str:
    """The name, with underscores added until no column has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def _append(batches: Iterator[pa.RecordBatch], at: int, make: Callable[[list[str]], pa.Array],
            names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, at):
        yield pa.RecordBatch.from_arrays([*batch.columns, make(texts_of(batch, at))], names)


def with_made(df: DataFrame, text: str, name: str, kind: DataType,
              make: Callable[[list[str]], pa.Array]) -> DataFrame:
    """All columns and one more, which ``make`` computes from the texts of a slice.

    It takes the place of a column that has the same name.
    """
    new = fresh(df, name)
    made = df.mapInArrow(partial(_append, at=df.columns.index(text), make=make, names=[*df.columns, new]),
                         StructType([*df.schema.fields, StructField(new, kind)]))
    return made if new == name else made.drop(name).withColumnRenamed(new, name)
