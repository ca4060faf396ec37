"""Recommended Spark configuration for the jobs. None of these settings affect query results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    # Joins on a hot airport or hour key rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JVM case mappings are sufficient for codes, and skipping ICU saves seconds of startup time per executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # One load compiles a few hundred classes; with the default of 100 each micro-batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# Local mode runs in a single JVM, on data that is small relative to Spark's default page and split sizes.
LOCAL_SETTINGS = {
    "spark.driver.memory": "6g",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.buffer.pageSize": "2m",
    # By default, partition discovery launches one task per directory, so task startup dominates the listing time.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("flightmart").config(map=SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if master.startswith("local") else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()
