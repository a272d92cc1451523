"""Running a function over texts inside Spark tasks, a bounded number of bytes at a time."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import learnlog.llm

# Tasks carry this subpackage's functions with them, so executors need not
# have the library installed.
cloudpickle.register_pickle_by_value(learnlog.llm)

# Rows and bytes of text handed to the function at once; only a longer text
# makes a larger slice, of its own.
SLICE_ROWS = 256
SLICE_BYTES = 4 * 2**20

Columns = Sequence[Sequence]


def release_memory() -> None:
    """Give memory that is no longer used back to the machine, where its C library can do so."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(batch: pa.RecordBatch, rows: int, size: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of at most ``rows`` rows and ``size`` bytes of text, or one longer row."""
    held = np.zeros(batch.num_rows + 1, np.int64)
    for column in batch.columns:
        if pa.types.is_binary(column.type):
            held[1:] += pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    held = held.cumsum()
    at = 0
    while at < batch.num_rows:
        end = int(np.searchsorted(held, held[at] + size, "right")) - 1
        end = min(max(end, at + 1), at + rows, batch.num_rows)
        yield batch.slice(at, end - at)
        at = end


def map_columns(
    df: DataFrame,
    make: Callable[[], Callable[[list[list]], Columns]],
    schema: str,
    rows: int = SLICE_ROWS,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply a function to slices of ``df`` and return what it makes of them.

    ``make`` is called once per task and returns the function, which gets the
    columns of a slice as lists and returns columns in the order of
    ``schema``, of any common length.  String columns arrive as UTF-8 bytes.
    A slice has at most ``rows`` rows and ``size`` bytes of text, or one longer row.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    binary = [F.col(f"`{c}`").cast("binary").alias(c) if t == "string" else F.col(f"`{c}`") for c, t in df.dtypes]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = make()
        for batch in batches:
            for part in slices(batch, rows, size):
                made = each([c.to_pylist() for c in part.columns])
                arrays = [pa.array(c, f.type) for c, f in zip(made, arrow_schema)]
                if arrays and len(arrays[0]):
                    yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
                del part, made, arrays
            del batch
            pa.default_memory_pool().release_unused()
        # Workers outlive their tasks; what they hold is missing elsewhere.
        del each
        release_memory()

    return df.select(*binary).mapInArrow(run, spark_schema)


def map_rows(
    df: DataFrame,
    make: Callable[[], Callable[[list[list]], Iterable[tuple]]],
    schema: str,
    rows: int = SLICE_ROWS,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Like ``map_columns`` for functions that yield rows."""

    def make_columns():
        each = make()
        return lambda columns: list(zip(*each(columns)))

    return map_columns(df, make_columns, schema, rows, size)


def map_groups(
    left: DataFrame, right: DataFrame, keys: Sequence[str], each: Callable[[pa.Table, pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``each`` to the rows of both tables that agree in ``keys``; it returns columns in the order of ``schema``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(a: pa.Table, b: pa.Table) -> pa.Table:
        made = [pa.array(c, f.type) for c, f in zip(each(a, b), arrow_schema)]
        return pa.Table.from_arrays(made, schema=arrow_schema)

    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(run, spark_schema)
