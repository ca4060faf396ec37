"""A landing zone for parsed flight files, each of which may consist of many Parquet part files.

Streaming the part files directly could split one source file across micro-batches. Instead, a completion marker is
written for each source file after all of its parts, and the stream reads the markers::

    <folder>/parts/<delivery>/file=<hash of the name>/*.parquet
    <folder>/complete/<delivery>.<hash of the name>
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import zip_longest
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.schemas import FLIGHT_RECORDS, to_ddl
from flightmart.sources.filesystem import Folder, escape_glob
from flightmart.sources.scratch import PARQUET_OPTIONS
from flightmart.streaming.runner import read_file_name_stream


class LandingZone:
    """The landing zone at ``path``, used by both the producer and the load job."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._complete = Folder(spark, f"{path}/complete")
        if not self._complete.exists():
            self._complete.create_new()

    def deliver(self, flights_df: DataFrame) -> None:
        """Write flight records in parallel, then one marker per file. Each ``source_file`` must be included in full."""
        delivery_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid4().hex}"
        parts_dir = f"{self.path}/parts/{delivery_id}"
        output_df = flights_df.withColumn("file", F.md5("source_file"))
        output_df.write.options(**PARQUET_OPTIONS).partitionBy("file").parquet(
            parts_dir
        )
        for name in Folder(self.spark, parts_dir).names():
            if name.startswith("file="):
                self._complete.publish_text(
                    f"{delivery_id}.{name.removeprefix('file=')}", "complete\n"
                )

    def markers(self, files_per_batch: int | None = None) -> DataFrame:
        """Return a stream of completion markers, with each marker's name in ``file_name``."""
        return read_file_name_stream(
            self.spark, f"{self.path}/complete", "*", files_per_batch
        )

    def read(self, markers: Iterable[str]) -> Iterator[DataFrame]:
        """Yield the records of the marked files. Each redelivery of a file appears in a later DataFrame."""
        paths_by_file = defaultdict(list)
        for marker in sorted(markers):
            delivery_id, file_hash = marker.split(".")
            paths_by_file[file_hash].append(
                escape_glob(f"{self.path}/parts/{delivery_id}/file={file_hash}")
            )
        for paths in zip_longest(*paths_by_file.values()):
            yield self.spark.read.schema(to_ddl(FLIGHT_RECORDS)).parquet(
                *filter(None, paths)
            )
