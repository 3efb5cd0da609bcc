"""Listing a download tree as a table, with the first bytes of each file, instead of walking it on one machine.

The listing is a Spark data source of its own. Only the upper folders are listed up front; the folders
below them are dealt to tasks, each of which walks its own and reads no more of a file than its first bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

HEAD_BYTES = 16
DEPTH = 2  # levels of folders listed up front
TASKS = 1_000


def open_store(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system that holds ``path`` (a local path or any URI that Arrow knows) and the path in it."""
    return pafs.FileSystem.from_uri(re.sub("^file:/+", "/", path).rstrip("/"))


class _Folders(InputPartition):
    """Folders of one task, each with whether it is listed with all that lies below it."""

    def __init__(self, folders: list[tuple[str, bool]]):
        super().__init__(folders)


class _TreeReader(DataSourceReader):
    def __init__(self, root: str):
        self.root = root

    def partitions(self) -> list[_Folders]:
        store, top = open_store(self.root)
        level, folders = [top], []
        for _ in range(DEPTH):
            folders += [(folder, False) for folder in level]
            found = (i for folder in level for i in store.get_file_info(pafs.FileSelector(folder)))
            level = [i.path for i in found if i.type == pafs.FileType.Directory]
        folders += [(folder, True) for folder in level]
        return [_Folders(folders[k::TASKS]) for k in range(min(TASKS, len(folders)))]

    def read(self, partition: _Folders) -> Iterator[tuple]:
        store, top = open_store(self.root)
        for folder, whole in partition.value:
            for info in store.get_file_info(pafs.FileSelector(folder, recursive=whole)):
                if info.type == pafs.FileType.File:
                    with store.open_input_stream(info.path, compression=None) as file:
                        head = file.read(HEAD_BYTES)
                    yield info.path[len(top) :].lstrip("/"), info.size, info.mtime, head


class FileTree(DataSource):
    """Files below the folder given as ``path``: path from there, length, time of change and first bytes."""

    @classmethod
    def name(cls) -> str:
        return "file_tree"

    def schema(self) -> str:
        return "path string, length bigint, modified_at timestamp, head binary"

    def reader(self, schema) -> _TreeReader:
        return _TreeReader(self.options["path"])


def scan_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` with its ``path`` from there, ``length``, ``modified_at`` and ``head``."""
    spark.dataSource.register(FileTree)
    return spark.read.format("file_tree").load(root)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """As ``scan_tree``, with whole paths."""
    top = re.sub("^file:/+", "/", root).rstrip("/")
    return scan_tree(spark, root).withColumn("path", F.concat(F.lit(f"{top}/"), "path"))
