"""Temporary storage in the cluster's shared checkpoint directory."""

import re
import tempfile
from functools import cache
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from flightmart.sources.filesystem import Folder, escape_glob

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Each row group is read by a single task. The data compresses so well that a default-sized row group would hold
# many millions of rows.
PARQUET_OPTIONS = {"parquet.block.row.count.limit": 500_000}


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark is in local mode."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_process(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _create_local_temp_dir()


@cache
def _create_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="flightmart-")


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, for output with no caller-specified location."""
    return f"{shared_folder(spark)}/flightmart-{label}-{uuid4().hex}"


def write_and_read(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Write a DataFrame to a new Parquet directory and read it back."""
    df.write.options(**PARQUET_OPTIONS, **options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


class ScratchDir:
    """A new temporary directory for intermediate tables.

    As a context manager, it deletes only that directory on exit. Use it without ``with`` when a returned
    DataFrame still reads from it.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.path = new_temp_path(spark, "scratch")
        self._folder = Folder(spark, self.path)
        self._folder.create_new()

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame to storage and read it back.

        Unlike a cache, the result survives executor loss, has no lineage, and has accurate size statistics,
        which Spark uses to decide whether to broadcast it.
        """
        return write_and_read(df, f"{self.path}/{uuid4().hex}")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._folder.discard()
