"""Running NumPy and Arrow code inside tasks, on pieces of a bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path
from threading import Lock
from typing import Any
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flightmart.llm.arrays import run_bounds
from flightmart.sources.filesystem import Folder
from flightmart.sources.scratch import new_temp_path

# Kernels make several eight-byte arrays per input byte. At this size those stay in the processor's cache.
PIECE_BYTES = 1 << 18

Columns = Mapping[str, Any]
Kernel = Callable[[pa.RecordBatch], Iterable[Columns]]
StreamKernel = Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]]

_registered_app_ids: set[str] = set()
_registration_lock = Lock()


def map_partitions(df: DataFrame, kernel: StreamKernel, schema: str) -> DataFrame:
    """Run a kernel over each partition. It yields columns by name: lists, NumPy arrays or Arrow arrays."""
    distribute_library(df.sparkSession)
    struct = StructType.fromDDL(schema)
    fields = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in kernel(batches):
            yield pa.record_batch(
                [_to_arrow_array(columns[field.name], field.type) for field in fields],
                schema=fields,
            )

    run.__name__ = kernel.__name__
    return df.mapInArrow(run, struct)


def map_chunks(
    df: DataFrame, kernel: Kernel, schema: str, piece_bytes: int = PIECE_BYTES
) -> DataFrame:
    """Run a kernel over non-empty pieces of about ``piece_bytes``. A row is never cut, however long it is."""
    return map_partitions(
        df,
        _make_chunked_kernel(
            kernel, lambda batches: split_batches(batches, piece_bytes)
        ),
        schema,
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Kernel,
    schema: str,
    tasks: int | None = None,
) -> DataFrame:
    """Shuffle by integer keys and run a kernel over pieces that hold whole groups, sorted by key.

    One call serves many small groups. The caller must see to it that no group outgrows a task's memory.

    Args:
        tasks: a fixed number, for a kernel so costly that Spark should not merge small partitions.
    """
    grouped = (
        df.repartition(tasks, *keys) if tasks else df.repartition(*keys)
    ).sortWithinPartitions(*keys)
    return map_partitions(
        grouped,
        _make_chunked_kernel(
            kernel,
            lambda batches: _align_batches_to_groups(
                split_batches(batches, PIECE_BYTES), keys
            ),
        ),
        schema,
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], piece_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches into pieces of about ``piece_bytes``."""
    for batch in batches:
        sizes = np.ones(len(batch), np.int64)
        for column in batch.columns:
            varies = column.type in (
                pa.string(),
                pa.binary(),
                pa.large_string(),
                pa.large_binary(),
            )
            sizes += (
                pc.binary_length(column).fill_null(0).to_numpy()
                if varies
                else column.nbytes // max(len(batch), 1)
            )
        for start, end in pairwise(
            run_bounds(np.cumsum(sizes) // piece_bytes).tolist()
        ):
            yield batch.slice(start, end - start)


def numbers(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Numeric columns without nulls, as NumPy arrays."""
    return [batch[name].to_numpy() for name in names]


def _align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Move the cuts of a sorted stream so that none falls inside a group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        last_group = int(run_bounds(*numbers(batch, *keys))[-2])
        if last_group or (
            held and any(held[-1][key][-1] != batch[key][0] for key in keys)
        ):
            yield pa.concat_batches([*held, batch.slice(0, last_group)])
            held = []
        held.append(batch.slice(last_group))
    if held:
        yield pa.concat_batches(held)


def _make_chunked_kernel(
    kernel: Kernel, cut: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
) -> StreamKernel:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for piece in cut(batches):
            yield from kernel(piece)

    run.__name__ = kernel.__name__
    return run


def _to_arrow_array(values: Any, kind: pa.DataType) -> pa.Array:
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def distribute_library(spark: SparkSession) -> None:
    """Make the library importable on every executor, present or future, once per application."""
    with _registration_lock:
        if spark.sparkContext.applicationId in _registered_app_ids:
            return
        package = Path(__file__).parents[1]
        archive = io.BytesIO()
        # If it isn't a folder, the library came as an archive through --py-files and the executors have it.
        if package.is_dir():
            with zipfile.ZipFile(archive, "w") as modules:
                for module in package.rglob("*.py"):
                    modules.writestr(
                        str(module.relative_to(package.parent)), module.read_bytes()
                    )
            folder = new_temp_path(spark, "code")
            name = f"flightmart-{uuid4().hex}.zip"
            Folder(spark, folder).publish_bytes(name, archive.getvalue())
            spark.sparkContext.addPyFile(f"{folder}/{name}")
        _registered_app_ids.add(spark.sparkContext.applicationId)
