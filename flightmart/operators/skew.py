"""Hot key detection and salting for joins between two large tables where the left side is skewed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_FRACTION = 0.01
# A hot key must account for at least 1 / MAX_HOT_KEYS of the rows, which also caps the number of hot keys.
MAX_HOT_KEYS = 50
MIN_HOT_ROWS = 10_000
SAMPLES_PER_GROUP = 8


def find_hot_keys(df: DataFrame, key: Column) -> list:
    """Estimate from a sample which values of a non-null key account for a large share of the rows.

    Hot keys only affect how a join is distributed across tasks, never its result.
    """
    sample = df.sample(SAMPLE_FRACTION, seed=0)
    return _select_hot_keys(
        sample.select(key.alias("key"), F.lit(1 / SAMPLE_FRACTION).alias("rows"))
    )


def sample_keys_agg(key: Column | str, row_id: str) -> Column:
    """Return an aggregate that samples the keys of a few rows per group, so counting and sampling can share a scan."""
    return F.array(
        *(
            F.min_by(key, F.hash(row_id, F.lit(seed)))
            for seed in range(SAMPLES_PER_GROUP)
        )
    )


def find_hot_keys_from_groups(
    groups: DataFrame, samples_col: str, count_col: str
) -> list:
    """Find hot keys from the :func:`sample_keys_agg` samples and row counts of many small groups.

    Unlike :func:`find_hot_keys`, this does not scan the underlying rows.
    """
    return _select_hot_keys(
        groups.select(
            F.explode(samples_col).alias("key"),
            (F.col(count_col) / SAMPLES_PER_GROUP).alias("rows"),
        )
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Column,
    how: str,
    *,
    left_is_hot: Column,
    right_is_hot: Column,
    by: str,
) -> DataFrame:
    """Run an inner or left-sided join, salting hot left rows by a hash of column ``by`` to spread them over all tasks.

    Only right rows with a hot key are replicated. ``left_is_hot`` and ``right_is_hot`` must agree on matching rows.
    """
    num_salts = 4 * int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left_salt = F.when(left_is_hot, F.pmod(F.hash(by), F.lit(num_salts))).otherwise(0)
    right_salts = F.sequence(F.lit(0), F.when(right_is_hot, num_salts - 1).otherwise(0))
    return (
        left.withColumn("_salt", left_salt)
        .join(
            right.withColumn("_copy", F.explode(right_salts)),
            on & F.expr("_salt = _copy"),
            how,
        )
        .drop("_salt", "_copy")
    )


def _select_hot_keys(sample: DataFrame) -> list:
    """Return the hot keys of a weighted sample, where ``rows`` is the weight of each sampled ``key``."""
    totals = sample.rollup("key").agg(F.sum("rows").alias("rows"))
    top_counts = dict(totals.orderBy(F.desc("rows")).take(MAX_HOT_KEYS + 1))
    threshold = max(top_counts.pop(None, 0) / MAX_HOT_KEYS, MIN_HOT_ROWS)
    return sorted(
        key for key, row_count in top_counts.items() if row_count >= threshold
    )
