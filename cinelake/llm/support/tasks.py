"""Helpers for running NumPy code on Arrow batches inside Spark tasks."""

import ctypes
import io
import sys
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache
from importlib import resources
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from cinelake.session import create_scratch_dir
from cinelake.sources.files import Location

PACKAGE = __name__.partition(".")[0]

Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, object]

_contexts_with_package = WeakSet()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a ``func`` that yields mappings of column name to array or list."""
    _ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def run(batches):
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        release_memory()

    return df.mapInArrow(run, schema)


def batch_udf(func: Callable[..., object], return_type: str) -> Callable[..., Column]:
    """Create a UDF that calls ``func`` with one Arrow array per argument."""
    _ship_package(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def run(*columns: pa.Array) -> pa.Array:
        values = pa.array(func(*columns), arrow_type)
        release_memory()
        return values

    return arrow_udf(run, return_type)


def document_udf(
    func: Callable[..., object], return_type: str
) -> Callable[..., Column]:
    """Create a row-wise ``batch_udf`` for work that is vectorized within each document.

    ``func`` is called once per row. Numeric lists are passed as NumPy arrays, and null lists as
    empty arrays.
    """
    return batch_udf(
        lambda *columns: list(map(func, *map(cells, columns))), return_type
    )


def release_memory() -> None:
    """Return freed Arrow and NumPy memory to the OS. Workers otherwise hold it even when idle."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := _load_malloc_trim():
        malloc_trim(0)


def cells(column: pa.Array) -> Iterator:
    """Iterate over a column's values, returning numeric lists as NumPy views."""
    if not pa.types.is_list(column.type):
        return (value.as_py() for value in column)
    values = column.values.to_numpy()
    offsets = column.offsets.to_pylist()
    return (values[start:end] for start, end in zip(offsets, offsets[1:]))


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null ``texts`` and their boundary offsets."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of rows with equal integer ``keys``."""
    is_group_start = np.zeros(batch.num_rows, bool)
    is_group_start[:1] = True
    for key in keys:
        values = batch[key].to_numpy()
        is_group_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_group_start)


def rebatch_by_group(batches: Batches, keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``keys`` so that no group spans multiple batches."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = group_starts(combined, keys)[-1]
        pending = [combined.slice(last_group_start)]
        if last_group_start:
            yield combined.slice(0, last_group_start)
    yield from pending


def iter_groups(batches: Batches, keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Split each sorted batch wherever ``keys`` change."""
    for batch in batches:
        starts = group_starts(batch, keys)
        for start, length in zip(starts, np.diff(starts, append=batch.num_rows)):
            yield batch.slice(start, length)


@cache
def _load_malloc_trim() -> Callable[[int], int] | None:
    """Return glibc's ``malloc_trim``, which releases free pages, or None for other C libraries."""
    return (
        getattr(ctypes.CDLL(None), "malloc_trim", None)
        if sys.platform == "linux"
        else None
    )


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once, so that it need not be installed on them."""
    if spark.sparkContext in _contexts_with_package:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        directories = [(PACKAGE, resources.files(PACKAGE))]
        for path, directory in directories:
            for entry in directory.iterdir():
                if entry.is_dir():
                    directories.append((f"{path}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{path}/{entry.name}", entry.read_bytes())
    target = Location(
        spark, f"{create_scratch_dir(spark, 'code')}/{PACKAGE}-{uuid.uuid4().hex}.zip"
    )
    target.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(target.uri)
    _contexts_with_package.add(spark.sparkContext)
