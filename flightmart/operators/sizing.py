"""Size shuffles and joins by row count.

Spark sizes tasks by compressed bytes. Flight data compresses so well that a default-sized task holds millions of rows.
"""

from math import ceil

from pyspark.sql import SparkSession

# Target rows per task. A hash table or sort of this size fits comfortably in task memory.
TASK_ROWS = 500_000
# Broadcast threshold. A lookup table of short codes or dates with this many rows takes only a few megabytes.
MAX_LOOKUP_ROWS = 100_000


def estimate_num_tasks(spark: SparkSession, rows: int) -> int:
    """Return a task count that uses every core and limits each task to about :data:`TASK_ROWS` rows."""
    return max(spark.sparkContext.defaultParallelism, ceil(rows / TASK_ROWS))
