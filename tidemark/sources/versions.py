"""A table of several folders, whose newest version is switched by one rename.

A version file lists the folders that make up the table. Readers take the newest one, so
they see a whole change or nothing of it. There may be many readers, but only one writer
at a time.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


class Versions:
    """The versions of a table below ``path``, and the folders that this object made for it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.made: set[str] = set()
        jvm = spark.sparkContext._jvm
        self._file = jvm.org.apache.hadoop.fs.Path
        self._text = jvm.org.apache.commons.io.IOUtils
        self._fs = self._file(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _versions(self) -> list[str]:
        folder = self._file(f"{self.path}/_versions")
        if not self._fs.exists(folder):
            return []
        return sorted(f.getPath().getName() for f in self._fs.listStatus(folder) if f.getPath().getName().isdigit())

    def exists(self) -> bool:
        return bool(self._versions())

    def create(self):
        """Start an empty table, unless there is one."""
        if not self.exists():
            self._commit([])
        return self

    def parts(self) -> list[dict]:
        """What the newest version says of each of its folders."""
        versions = self._versions()
        if not versions:
            return []
        stream = self._fs.open(self._file(f"{self.path}/_versions/{versions[-1]}"))
        try:
            return json.loads(self._text.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _commit(self, parts: list[dict]) -> None:
        """Make ``parts`` the table, by one rename."""
        versions = self._versions()
        name = f"{int(versions[-1]) + 1 if versions else 0:020d}"
        draft = self._file(f"{self.path}/_versions/draft-{uuid.uuid4().hex}")
        stream = self._fs.create(draft, False)
        stream.write(bytearray(json.dumps(parts).encode()))
        stream.close()
        if not self._fs.rename(draft, self._file(f"{self.path}/_versions/{name}")):
            raise RuntimeError(f"version {name} of {self.path} was written by somebody else")

    def _new_folder(self) -> str:
        folder = f"batch={uuid.uuid4().hex[:12]}"
        self.made.add(folder)
        return folder
