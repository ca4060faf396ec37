"""Store token ids in files of length-delimited records, with a separate offset index for shuffled reads.

A dataset is a directory with three parts:

- ``records/``: files of frames (see :mod:`flightmart.llm.framing`) in ascending ``doc_id`` order. Each payload holds
  the ``doc_id`` (signed, 64 bits), the token id width in bytes (8 bits) and the token ids, all little-endian.
- ``index/``: Parquet, one row per record: ``doc_id``, ``file``, byte ``offset`` and ``size``, and ``n_tokens``.
- ``manifest/``: Parquet, one row per file: ``file``, ``first_doc_id``, ``records``, ``n_tokens`` and ``start``.

Each task attempt writes to unique file names, and only output committed by Spark is indexed. A lost executor may
therefore leave an orphaned file, but readers never open it. The manifest is written last.
"""

import io
import struct
from collections.abc import Iterable, Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm.arrays import run_bounds
from flightmart.llm.corpus import select_document_texts
from flightmart.llm.framing import CorruptRecordError, encode_frame, read_frame
from flightmart.llm.tokenising import ENCODING_PIECE_BYTES, Vocabulary
from flightmart.llm.workers import Columns, map_chunks, map_partitions, split_batches
from flightmart.llm.workspace import (
    Workspace,
    get_shuffle_partitions,
    materialize,
    with_exclusive_prefix_sum,
)
from flightmart.sources.filesystem import Folder, escape_glob

END_ID = 0
FILE_BYTES = 1 << 28
FETCH_BYTES = 1 << 24
_HEADER = struct.Struct("<qB")
_BUFFER_BYTES = 1 << 20
_ROWS_PER_BATCH = 256


def write_token_records(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    end_id: int = END_ID,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Tokenize each text without truncation, append ``end_id``, and write one record per document to a new directory.

    A null or empty text produces a record containing only ``end_id``, and an empty input produces a dataset with no
    record files. Rows with a null id are dropped, rows are deduplicated by id, and other columns are ignored.

    Args:
        path: a directory that does not exist yet, on a file system that all executors can access through Arrow.
        file_bytes: the size at which a task rolls over to a new file.
    """
    records_dir = Folder(docs.sparkSession, f"{path}/records")
    Folder(docs.sparkSession, path).create_new()
    records_dir.create_new()
    records_uri = records_dir.resolve()

    def encode_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, int, bytes]]:
        bytes_written = 0
        for chunk in split_batches(batches, ENCODING_PIECE_BYTES):
            ids, offsets = vocabulary.encode(chunk["text"], end_id)
            for doc_id, (start, end) in zip(
                chunk["doc_id"].to_pylist(), pairwise(offsets.tolist())
            ):
                record = encode_frame(_serialise(doc_id, ids[start:end]))
                yield bytes_written // file_bytes, doc_id, end - start, record
                bytes_written += len(record)

    def write_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        fs, directory = _resolve_file_system(records_uri)
        for file_number, file_records in groupby(
            encode_records(batches), key=lambda item: item[0]
        ):
            filename = f"{TaskContext.get().partitionId():06}-{file_number:04}-{uuid4().hex}.records"
            offset = 0
            with fs.open_output_stream(
                f"{directory}/{filename}", buffer_size=_BUFFER_BYTES
            ) as stream:
                for _, doc_id, n_tokens, record in file_records:
                    stream.write(record)
                    yield {
                        "doc_id": doc_id,
                        "file": filename,
                        "offset": offset,
                        "size": len(record),
                        "n_tokens": n_tokens,
                    }
                    offset += len(record)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return _batched(write_records(batches))

    sorted_texts = (
        select_document_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    schema = "doc_id long, file string, offset long, size long, n_tokens long"
    index = materialize(
        map_partitions(sorted_texts, write_partition, schema), f"{path}/index"
    )
    file_stats = index.groupBy("file").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.count("*").alias("records"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    with Workspace(docs.sparkSession) as workspace:
        materialize(
            with_exclusive_prefix_sum(
                file_stats, "n_tokens", "start", [], "first_doc_id", workspace
            ),
            f"{path}/manifest",
        )


def read_token_records(spark: SparkSession, path: str) -> DataFrame:
    """Read every file sequentially. The job fails if a file is corrupt, truncated or has trailing data.

    Returns:
        ``doc_id``, ``start`` (the token count of all earlier records) and ``ids``, as little-endian 32-bit integers.
    """
    manifest = _read_part(spark, path, "manifest")
    records_uri = Folder(spark, f"{path}/records").resolve()

    def read_records(
        filename: str, n_records: int, token_offset: int
    ) -> Iterator[dict]:
        fs, directory = _resolve_file_system(records_uri)
        with fs.open_input_stream(
            f"{directory}/{filename}", buffer_size=_BUFFER_BYTES
        ) as stream:
            for _ in range(n_records):
                record = _deserialise(read_frame(stream))
                yield record | {"start": token_offset}
                token_offset += len(record["ids"]) // 4
            if stream.read(1):
                raise CorruptRecordError(f"{filename} goes on after its last record")

    def read_files(chunk: pa.RecordBatch) -> Iterator[Columns]:
        for entry in chunk.to_pylist():
            yield from _batched(
                read_records(entry["file"], entry["records"], entry["start"])
            )

    files = manifest.select("file", "records", "start").repartition(
        get_shuffle_partitions(spark)
    )
    return map_chunks(files, read_files, "doc_id long, start long, ids binary")


def read_shuffled(
    spark: SparkSession, path: str, seed: int, fetch_bytes: int = FETCH_BYTES
) -> DataFrame:
    """Read every record (``doc_id``, ``ids``) once, in a pseudorandom order determined only by the seed.

    Only the index is sorted, so the token ids never pass through a Spark shuffle. Each task fetches about
    ``fetch_bytes`` of records at a time, opening each file once per fetch and reading in offset order. The job
    fails if a record is corrupt or does not match its index entry.
    """
    index = _read_part(spark, path, "index")
    records_uri = Folder(spark, f"{path}/records").resolve()

    def fetch_records(chunk: pa.RecordBatch) -> Iterator[Columns]:
        fs, directory = _resolve_file_system(records_uri)
        for start, end in pairwise(
            run_bounds(np.cumsum(chunk["size"].to_numpy()) // fetch_bytes).tolist()
        ):
            yield from _batched(
                _fetch_records(
                    fs, directory, chunk.slice(start, end - start).to_pylist()
                )
            )

    shuffled_index = index.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").drop(
        "n_tokens"
    )
    return map_chunks(shuffled_index, fetch_records, "doc_id long, ids binary")


def _fetch_records(fs: FileSystem, directory: str, entries: list[dict]) -> list[dict]:
    """Fetch the records for the given index entries, preserving the order of the entries."""
    records_by_id = {}
    for filename, file_entries in groupby(
        sorted(entries, key=itemgetter("file", "offset")), key=itemgetter("file")
    ):
        with fs.open_input_file(f"{directory}/{filename}") as file:
            for entry in file_entries:
                record = _deserialise(
                    read_frame(io.BytesIO(file.read_at(entry["size"], entry["offset"])))
                )
                if record["doc_id"] != entry["doc_id"]:
                    raise CorruptRecordError(
                        f"{filename} lacks document {entry['doc_id']} at byte {entry['offset']}"
                    )
                records_by_id[entry["doc_id"]] = record
    return [records_by_id[entry["doc_id"]] for entry in entries]


def _read_part(spark: SparkSession, path: str, part: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{path}/{part}"))


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Convert a Hadoop URI to an Arrow file system and path. Hadoop uses ``s3a`` and doesn't percent-encode paths."""
    scheme, path = uri.split(":", 1)
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )


def _serialise(doc_id: int, ids: np.ndarray) -> bytes:
    return _HEADER.pack(doc_id, ids.itemsize) + ids.tobytes()


def _deserialise(payload: bytes) -> dict:
    doc_id, width = _HEADER.unpack_from(payload)
    return {
        "doc_id": doc_id,
        "ids": np.frombuffer(payload, f"<u{width}", offset=_HEADER.size)
        .astype("<u4")
        .tobytes(),
    }


def _batched(rows: Iterable[dict]) -> Iterator[Columns]:
    rows = iter(rows)
    while batch := list(islice(rows, _ROWS_PER_BATCH)):
        yield {name: [row[name] for row in batch] for name in batch[0]}
