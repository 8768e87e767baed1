"""Helpers for small text files on any Hadoop-compatible file system. Not used for table data."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return a fully qualified path that catalogs and other applications resolve identically."""
    path = _get_path_class(spark)(location)
    return _get_file_system(spark, path).makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    path = _get_path_class(spark)(location)
    return _get_file_system(spark, path).exists(path)


def list_subfolders(spark: SparkSession, location: str) -> list[str]:
    """Return immediate subdirectory paths, or an empty list if ``location`` does not exist."""
    path = _get_path_class(spark)(location)
    entries = (
        _get_file_system(spark, path).listStatus(path)
        if exists(spark, location)
        else []
    )
    return [
        f"{location}/{entry.getPath().getName()}"
        for entry in entries
        if entry.isDirectory()
    ]


class NumberedFiles:
    """A directory of immutable files numbered consecutively from 1."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = _get_path_class(spark)
        self._folder = self._new_path(location)
        self._fs = _get_file_system(spark, self._folder)
        self._last_seen = 0

    def last(self) -> int:
        """Return the highest file number, or 0, using exponential search to limit lookups."""
        number, step = self._last_seen, 1
        while step:
            if self._fs.exists(self._path(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        self._last_seen = number
        return number

    def read(self, number: int) -> str:
        """Read the file with the given number as text."""
        stream = self._fs.open(self._path(number))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, number: int, text: str) -> None:
        """Create a file atomically, raising ``FileExistsError`` if its number is in use."""
        tmp_path = self._new_path(self._folder, f".{uuid.uuid4().hex}")
        target = self._path(number)
        stream = self._fs.create(tmp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._fs.exists(target) or not self._fs.rename(tmp_path, target):
            raise FileExistsError(f"another writer has made {target.toString()}")

    def _path(self, number: int) -> JavaObject:
        return self._new_path(self._folder, f"{number:010d}.json")


def _get_path_class(spark: SparkSession) -> JavaClass:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")


def _get_file_system(spark: SparkSession, path: JavaObject) -> JavaObject:
    return path.getFileSystem(spark._jsc.hadoopConfiguration())
