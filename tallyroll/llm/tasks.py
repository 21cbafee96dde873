"""Helpers for running vectorized Arrow code on a column in size-bounded chunks."""

import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 4 << 20
# Fixed per-row overhead, so that a chunk of empty rows is also bounded.
_ROW_BYTES = 256
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class BroadcastModel[Value]:
    """A model of bounded size, broadcast once to each executor. Each task deserializes its own copy."""

    def __init__(self, spark: SparkSession, value: Value):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))
        self._value = None

    @property
    def value(self) -> Value:
        if self._value is None:
            self._value = pickle.loads(self._pickled.value)
        return self._value


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to fit in one chunk for the rest of the session, unless a size is already configured.

    This does not affect results. Default batches of up to 64 MB are held in several copies outside the executor heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, CHUNK_BYTES // 2)


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def chunk_slices(values: pa.Array, chunk_size: int = CHUNK_BYTES) -> list[slice]:
    """Return slices of a string or list array of about `chunk_size` bytes or elements each. Values are never split."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    chunk_ids = (
        np.cumsum(lengths.fill_null(0).to_numpy() + np.int64(_ROW_BYTES)) // chunk_size
    )
    return [
        slice(*bounds)
        for bounds in pairwise(
            [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(values)]
        )
    ]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, chunk_size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches into chunks with about `chunk_size` bytes in `column`."""
    for batch in batches:
        yield from (
            batch[chunk_slice]
            for chunk_slice in chunk_slices(batch[column], chunk_size)
        )


def make_chunked_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    chunk_size: int = CHUNK_BYTES,
    shares_worker: bool = False,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` in chunks sized by its first input column.

    By default, results are streamed chunk by chunk, which requires a dedicated Python worker. With `shares_worker`,
    the UDF shares a worker with others in the same `select`, but buffers the results of a whole Arrow batch.
    """

    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for chunk_slice in chunk_slices(columns[0], chunk_size):
                yield func(*(column[chunk_slice] for column in columns))
        pa.default_memory_pool().release_unused()

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays([*process_chunks([columns])])

    # Mark as nondeterministic so the optimizer does not inline the UDF into a later filter and evaluate it twice.
    return F.arrow_udf(
        process_batch if shares_worker else process_chunks, return_type
    ).asNondeterministic()


def make_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand the fields of `struct` into top-level columns, replacing existing columns with the same names."""
    temp_column = temp_column_name()
    df = df.select("*", struct.alias(temp_column))
    return (
        df.drop(*df.schema[temp_column].dataType.names)
        .select("*", f"{temp_column}.*")
        .drop(temp_column)
    )
