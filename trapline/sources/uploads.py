"""The decoys' real upload folders.

Spark's own file sources leave out empty files and names that begin with ``_`` or
``.``, which attackers like to use.  So the folders are listed and read with Arrow's
file systems, spread over the executors: one task row for each decoy, then one for
each file.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

SCHEMA = "path string, modification_time timestamp, length long, content binary"


def _names(folder: str, kind: fs.FileType) -> list[fs.FileInfo]:
    system, root = fs.FileSystem.from_uri(folder)
    return [f for f in system.get_file_info(fs.FileSelector(root, allow_not_found=False)) if f.type == kind]


def read_upload_folders(spark: SparkSession, folder: str) -> DataFrame:
    """``path, modification_time, length, content`` of each file directly inside ``<folder>/<decoy>/uploads``.

    ``folder`` is an absolute path or a URI that Arrow knows (local, HDFS, S3, GCS).
    ``path`` is relative to it.  Decoys without uploads have no rows.
    """

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for decoy in batch["decoy"].to_pylist():
                inside = {f.base_name for f in _names(f"{folder}/{decoy}", fs.FileType.Directory)}
                found = _names(f"{folder}/{decoy}/uploads", fs.FileType.File) if "uploads" in inside else []
                yield pa.record_batch({"path": pa.array([f"{decoy}/uploads/{f.base_name}" for f in found], pa.string())})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            [info] = system.get_file_info([f"{root}/{path}"])
            with system.open_input_stream(info.path) as file:
                content = file.read()
            yield pa.record_batch(
                {
                    "path": pa.array([path]),
                    "modification_time": pa.array([info.mtime], pa.timestamp("us", "UTC")),
                    "length": pa.array([len(content)], pa.int64()),
                    "content": pa.array([content], pa.binary()),
                }
            )

    decoys = spark.createDataFrame([(f.base_name,) for f in _names(folder, fs.FileType.Directory)], "decoy string")
    files = decoys.repartition("decoy").mapInArrow(list_files, "path string")
    return files.repartition(spark.sparkContext.defaultParallelism, "path").mapInArrow(read, SCHEMA)
