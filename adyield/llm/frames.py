"""Shared plumbing: Arrow column functions, shared files and written tables."""

from __future__ import annotations

import ctypes
import gc
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from adyield.session import shared_dir

SLICE_BYTES = 4 << 20
COLUMN_SLICE_BYTES = 1 << 20  # what is computed from a slice can take 30 times its room


def byte_slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``most`` bytes in ``column``; a longer value stands alone."""
    if not batch.num_rows:
        return
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths.astype(np.int64))
    start = 0
    while start < batch.num_rows:
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + most, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The column's values with NULL as the empty text."""
    return [t or "" for t in batch.column(column).to_pylist()]


def returning_memory(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``run``, after which the Python worker gives freed memory back to the system.

    Workers wait for further tasks, also of other kinds. What each kind leaves
    reserved would otherwise add up to more than an executor has.
    """

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(batches)
        finally:
            gc.collect()
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # GNU systems only
            if trim is not None:
                trim(0)

    return whole


def add_columns(
    df: DataFrame, added: str, compute: Callable[[pa.RecordBatch], list], column: str = "text"
) -> DataFrame:
    """Append the columns of the DDL string ``added``, computed from small row batches.

    ``compute`` gets a batch holding about a MB of ``column`` and returns one
    list or array per added column. Columns of ``df`` that carry an added
    name are replaced; all others pass through.
    """
    new = T.StructType.fromDDL(added)
    kept = df.drop(*new.names)
    schema = T.StructType(kept.schema.fields + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        kinds = [to_arrow_type(f.dataType) for f in new.fields]
        for batch in batches:
            for part in byte_slices(batch, column, COLUMN_SLICE_BYTES):
                values = [v if isinstance(v, pa.Array) else pa.array(v, type=k) for v, k in zip(compute(part), kinds)]
                yield pa.RecordBatch.from_arrays([*part.columns, *values], names=schema.names)

    return kept.mapInArrow(returning_memory(run), schema)


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the folder that driver and executors share."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once into a shared Parquet folder and read it back, which cuts its lineage."""
    spark, folder = df.sparkSession, new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def create_file(path: str):
    """Open a new file for writing in any storage pyarrow knows; missing folders are created."""
    store, inner = fs.FileSystem.from_uri(path)
    store.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    return store.open_output_stream(inner, compression=None)


def open_file(path: str):
    """Open a file for random-access reading in any storage pyarrow knows."""
    store, inner = fs.FileSystem.from_uri(path)
    return store.open_input_file(inner)


def read_bytes(path: str) -> bytes:
    """A small file (a tokenizer's vocabulary) as bytes, to be shipped to the executors."""
    with open(path, "rb") as f:
        return f.read()
