"""Intermediate tables for the text operators, written to shared storage so that they survive executor loss."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightmart.sources.scratch import ScratchDir, new_temp_path, write_and_read

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace(ScratchDir):
    """A scratch directory for corpus-sized intermediate tables."""

    def keep(self, df: DataFrame) -> DataFrame:
        return materialize(df, f"{self.path}/{uuid4().hex}")


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to ``path`` and read it back. Its shuffle files are cleaned up immediately."""
    conf = df.sparkSession.conf
    previous_setting = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return write_and_read(df, path, compression="zstd")
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_setting)


def persist_result(df: DataFrame) -> DataFrame:
    """Materialize a result that must outlive the workspace it is computed from."""
    return materialize(df, new_temp_path(df.sparkSession, "result"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_exclusive_prefix_sum(
    df: DataFrame,
    value_col: str,
    output_col: str,
    keys: list[str],
    order_col: str,
    workspace: Workspace,
) -> DataFrame:
    """Add ``output_col``: the sum of ``value_col`` over all preceding rows with the same keys.

    Rows are ordered by ``order_col``, which must be unique within each key. They are range-partitioned evenly,
    regardless of key skew. Each partition is summed independently, and only the partition totals are accumulated
    sequentially.
    """
    partitioned_df = workspace.keep(
        df.repartitionByRange(*keys, order_col).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    totals_df = partitioned_df.groupBy(*keys, "_range").agg(
        F.sum(value_col).alias("_total")
    )
    partition_offset = F.sum("_total").over(
        Window.partitionBy(*keys).orderBy("_range")
    ) - F.col("_total")
    local_prefix_sum = F.sum(value_col).over(
        Window.partitionBy(*keys, "_range").orderBy(order_col)
    ) - F.col(value_col)
    return (
        partitioned_df.join(
            totals_df.select(*keys, "_range", partition_offset.alias("_earlier")),
            [*keys, "_range"],
        )
        .withColumn(output_col, F.col("_earlier") + local_prefix_sum)
        .drop("_range", "_earlier")
    )
