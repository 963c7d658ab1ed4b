"""A Spark data source that reads framed record files into one row per frame.

``spark.read.format("record_files").load(root)`` lists the files under ``root`` (a local
path or any URI pyarrow's filesystems open, such as s3:// or hdfs://) and reads each file
in its own partition, record by record. Rows are ``(source_file, byte_offset, frame)`` with
``source_file`` relative to ``root``, the input of the frame checks and example decoding.

Damaged bytes between two sound frames come back as one row, cut to a bounded size; the
frame checks report what is wrong with it, and the frames after it are read as usual.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tessera.context import ship_package
from tessera.sources.record_scan import Reader, scan

SCHEMA = "source_file string, byte_offset bigint, frame binary"
DAMAGE_KEPT = 1 << 20
"""Bytes kept of a damaged range."""


def _filesystem(root: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(root) if "://" in root else (fs.LocalFileSystem(), root)


class FilePartition(InputPartition):
    def __init__(self, path: str, name: str, size: int):
        super().__init__(path)
        self.path = path
        self.name = name
        self.size = size


def read_frames(read: Reader, name: str, size: int) -> Iterator[tuple[str, int, bytes]]:
    """``(name, byte_offset, frame)`` for every frame and damaged range of a file."""
    for start, end, payload in scan(read, size):
        yield name, start, read(start, end - start if payload is not None else min(end - start, DAMAGE_KEPT))


class RecordFilesReader(DataSourceReader):
    def __init__(self, root: str):
        self.root = root

    def partitions(self) -> list[FilePartition]:
        from pyarrow import fs

        filesystem, base = _filesystem(self.root)
        infos = filesystem.get_file_info(fs.FileSelector(base, recursive=True))
        files = sorted((i.path, i.size) for i in infos if i.type == fs.FileType.File)
        prefix = base.rstrip("/") + "/"
        return [
            FilePartition(p, p[len(prefix):] if p.startswith(prefix) else p, size) for p, size in files
        ]

    def read(self, partition: FilePartition):
        filesystem, _ = _filesystem(self.root)
        with filesystem.open_input_file(partition.path) as file:
            yield from read_frames(lambda at, n: file.read_at(n, at), partition.name, partition.size)


class RecordFiles(DataSource):
    """The ``record_files`` format: one row per frame of every file under ``path``."""

    @classmethod
    def name(cls) -> str:
        return "record_files"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> RecordFilesReader:
        return RecordFilesReader(self.options["path"])


def read_record_files(spark: SparkSession, root: str) -> DataFrame:
    """Every frame of every file under ``root``: ``(source_file, byte_offset, frame)``."""
    ship_package(spark)
    spark.dataSource.register(RecordFiles)
    return spark.read.format("record_files").load(root)
