"""The raw log as a table whose files can be replaced while it is read and appended to.

Every append writes a new folder, and a version file lists the folders that make up the
log. Readers take the newest version, so they see a whole batch or nothing of it, and the
old files or their replacement, never both. There may be many readers, but only one
writer at a time.

    <path>/_versions/00000000000000000007      the folders of version 7, as JSON
    <path>/batch=<id>/kafka_topic=...          Parquet files
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.sequence import with_row_numbers
from tidemark.sources.versions import Versions
from tidemark.spec import COORDINATES, RAW_COLUMNS, RAW_SCHEMA

ROWS_PER_FILE = 1_000_000


class RawLog(Versions):
    """A raw log below ``path``. Its files are only ever removed by the object that wrote them."""

    # --- rows -----------------------------------------------------------------
    def _scans(self) -> list[DataFrame]:
        """The newest version as few scans: one of all batches that are whole, and one for each other folder."""
        reader, parts = self.spark.read.schema(RAW_SCHEMA).option("basePath", self.path), self.parts()
        whole = [f"{self.path}/{p['folder']}" for p in parts if not p["without"] and not p.get("files")]
        return ([reader.parquet(*whole)] if whole else []) + [
            reader.parquet(f"{self.path}/{p['folder']}").where(~F.col("kafka_topic").isin(p["without"]))
            for p in parts if p["without"] or p.get("files")]

    def read(self) -> DataFrame:
        """All rows of the newest version."""
        scans = [scan.select(*RAW_COLUMNS) for scan in self._scans()]
        return reduce(DataFrame.unionByName, scans) if scans else self.spark.createDataFrame([], RAW_SCHEMA)

    def append(self, rows: DataFrame) -> None:
        folder = self._new_folder()
        rows.select(*RAW_COLUMNS).write.partitionBy("kafka_topic").parquet(f"{self.path}/{folder}")
        self._commit([*self.parts(), {"folder": folder, "without": []}])

    def replace_topic(self, topic: str, rows: DataFrame) -> list[str]:
        """Put ``rows`` in the place of all rows of ``topic``.

        Returns the folders with replaced rows that another object wrote. They are no
        longer read, and whoever owns them should remove them."""
        before, folder = self.parts(), self._new_folder()
        rows.select(*RAW_COLUMNS).write.partitionBy("kafka_topic").parquet(f"{self.path}/{folder}")
        self._commit([*({**p, "without": sorted({*p["without"], topic})} for p in before), {"folder": folder, "without": []}])
        return self._remove([f"{p['folder']}/kafka_topic={topic}" for p in before])

    def _remove(self, folders: list[str]) -> list[str]:
        left = []
        for folder in folders:
            path = self._file(f"{self.path}/{folder}")
            if folder.split("/")[0] in self.made:
                self._fs.delete(path, True)
            elif self._fs.exists(path):
                left.append(str(path))
        return left

    # --- maintenance ------------------------------------------------------------
    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> list[str]:
        """Rewrite the log so that a file holds ``rows_per_file`` rows of one topic and
        partition, in order of their offsets. Only a partition's last file may hold fewer.

        Does nothing if the log is so already. Returns replaced folders as above."""
        before = self.parts()
        if not before or (len(before) == 1 and before[0].get("files") == rows_per_file):
            return []
        rows, folder = self.read(), self._new_folder()
        (in_files(rows, rows_per_file).repartition("kafka_topic", "kafka_partition", "file")
         .sortWithinPartitions("kafka_topic", "kafka_partition", "file", "kafka_offset")
         .write.partitionBy("kafka_topic", "kafka_partition", "file").parquet(f"{self.path}/{folder}"))
        self._commit([{"folder": folder, "without": [], "files": rows_per_file}])
        return self._remove([p["folder"] for p in before])

    def files(self) -> DataFrame:
        """One row for each file: kafka_topic, kafka_partition, first_offset, last_offset,
        rows, and missing, how many offsets between these two the log lacks."""
        offset = F.col("kafka_offset")
        files = [scan.groupBy("kafka_topic", "kafka_partition", F.col("_metadata.file_path").alias("path"))
                 .agg(F.min(offset).alias("first_offset"), F.max(offset).alias("last_offset"), F.count("*").alias("rows"))
                 for scan in self._scans()]
        return reduce(DataFrame.union, files).select(
            "kafka_topic", "kafka_partition", "first_offset", "last_offset", "rows",
            (F.col("last_offset") - F.col("first_offset") + 1 - F.col("rows")).alias("missing"))


def in_files(rows: DataFrame, rows_per_file: int) -> DataFrame:
    """``rows`` with ``file``, the number of the file within topic and partition.

    Ranks are only computed on coordinates. Of ``rows_per_file`` offsets in a row, at most
    one begins a file, so a small table with one row for so many offsets tells the rest."""
    partition = ["kafka_topic", "kafka_partition"]
    block = F.floor(F.col("kafka_offset") / rows_per_file)
    ranked = with_row_numbers(rows.select(*COORDINATES), partition, ["kafka_offset"])
    first = F.when((F.col("row_number") - 1) % rows_per_file == 0, F.col("kafka_offset"))
    blocks = (ranked.groupBy(*partition, block.alias("block"))
              .agg(F.min("row_number").alias("_rank"), F.min(first).alias("_first")))
    file = F.floor((F.col("_rank") - 1) / rows_per_file)
    begun = (F.col("kafka_offset") >= F.col("_first")) & ((F.col("_rank") - 1) % rows_per_file > 0)
    return (rows.withColumn("block", block).join(blocks, [*partition, "block"])
            .withColumn("file", (file + F.coalesce(begun, F.lit(False)).cast("long")).cast("int"))
            .drop("block", "_rank", "_first"))
