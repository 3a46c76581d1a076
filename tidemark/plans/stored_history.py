"""A type-2 history that is kept as a table and continued with each batch of changes.

A key's new changes usually follow all those known before. Then its last version and the
new changes tell everything, and nothing older is read, however long the history is. Only
a key with a change that comes late is computed again from the log.

Changes without a log position (LSN) count as the latest of all, so later ones keep
slipping in before them. They are kept beside the versions and placed again each time.

Each batch writes one folder with these tables:

* ``closed``: versions followed by one with a log position, with the number of their
  batch. They are never rewritten.
* ``open``: every key's other versions, mostly one a key.
* ``unplaced``: the changes without a log position.
* ``seen``: the greatest log position of every key.
* ``redone``: keys that were computed again. Their closed versions of earlier batches
  no longer count.

``open``, ``unplaced`` and ``seen`` are written anew with each batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.history import as_dimension, event_columns, version_rows
from tidemark.operators.latest import log_position
from tidemark.plans.warehouse import DIMENSION_NAMES
from tidemark.sources.versions import Versions
from tidemark.spec import EntitySpec


@dataclass(frozen=True)
class Extended:
    """How many keys one batch began, continued and computed again, and the versions written for them."""

    begun: int = 0
    continued: int = 0
    redone: int = 0
    versions: int = 0


class StoredHistory(Versions):
    """The history of ``spec`` below ``path``."""

    def __init__(self, spark: SparkSession, path: str, spec: EntitySpec):
        super().__init__(spark, path)
        self.spec, self.attributes = spec, list(spec.tracked)

    def _table(self, name: str, parts: list[dict]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.path}/{p['folder']}/{name}" for p in parts])

    def _save(self, rows: DataFrame, path: str) -> DataFrame:
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def read(self) -> DataFrame:
        """The dimension, as a full build from all batches would give it."""
        key, parts = self.spec.key, self.parts()
        if not parts:
            raise ValueError(f"{self.path} holds no history yet")
        redone = self._table("redone", parts).groupBy(F.col(key).alias("_key")).agg(F.max("batch").alias("_since"))
        closed = self._table("closed", parts).join(
            redone, F.col(key).eqNullSafe(F.col("_key")) & (F.col("batch") < F.col("_since")), "left_anti")
        rows = closed.drop("batch").unionByName(self._table("open", parts[-1:]))
        sk, created = DIMENSION_NAMES[self.spec.name]
        return as_dimension(rows, key, sk, self.attributes, created)

    def _late(self, new: DataFrame, parts: list[dict]) -> DataFrame:
        """Keys with a change that alters closed versions.

        That is one before the greatest position seen, or one in the transaction of an earlier
        version, since a transaction counts with its last change only. A row is locked while a
        transaction changes it, so a change with a position can only continue the last one.
        Others, which are few, are compared with all versions."""
        key = self.spec.key
        placed = F.col("source_lsn").isNotNull() & F.col("source_tx_id").isNotNull()
        names = [F.col(key).alias("_key"), F.col("source_tx_id").alias("_tx")]
        same = F.col(key).eqNullSafe(F.col("_key")) & F.col("source_tx_id").eqNullSafe(F.col("_tx"))
        before = new.join(self._table("seen", parts[-1:]), F.col(key).eqNullSafe(F.col("_key"))
                          & F.col("source_lsn").isNotNull() & (log_position() <= F.col("seen")), "left_semi")
        late = before.select(key).unionByName(new.join(
            self._table("open", parts[-1:]).where("source_lsn is not null").select(*names), same, "left_semi").select(key))
        unsure = new.where(~placed)
        if not unsure.isEmpty():
            late = late.unionByName(unsure.join(self._table("closed", parts).select(*names), same, "left_semi").select(key))
        return late.distinct().toDF("_late")

    def extend(self, new: DataFrame, log: DataFrame) -> Extended:
        """Continue the history with the ``new`` events.

        ``log`` holds all events, the new ones included; it is only read for keys with a late
        change. A batch without events changes nothing."""
        key, parts, folder = self.spec.key, self.parts(), self._new_folder()
        path, batch = f"{self.path}/{folder}", len(parts)
        columns = event_columns(key, self.attributes)
        same = F.col(key).eqNullSafe(F.col("_key"))
        seen = new.groupBy(F.col(key).alias("_key")).agg(
            F.max(F.when(F.col("source_lsn").isNotNull(), log_position())).alias("seen"))
        touched = seen.select("_key")
        if parts:
            known = self._table("seen", parts[-1:])
            touched = (touched.join(known.select(F.col("_key").alias("_known"), F.lit(True).alias("_old")),
                                    F.col("_key").eqNullSafe(F.col("_known")), "left")
                       .join(self._late(new, parts).withColumn("_again", F.lit(True)),
                             F.col("_key").eqNullSafe(F.col("_late")), "left")
                       .select("_key", F.when(F.col("_old").isNull(), "begun").when(F.col("_again"), "redone")
                               .otherwise("continued").alias("how")))
            seen = known.unionByName(seen).groupBy("_key").agg(F.max("seen").alias("seen"))
        else:
            touched = touched.withColumn("how", F.lit("begun"))
        touched = self._save(touched, f"{path}/touched")
        counts = {r["how"]: r["count"] for r in touched.groupBy("how").count().collect()}      # three rows at most
        if not counts:
            return Extended()
        late, events = touched.where("how = 'redone'"), new.select(*columns)
        if counts.get("continued"):
            state = (self._table("open", parts[-1:]).where("source_lsn is not null").select(*columns)
                     .unionByName(self._table("unplaced", parts[-1:])))
            events = events.unionByName(state.join(touched.where("how = 'continued'"), same, "left_semi"))
        if counts.get("redone"):
            events = (events.join(late, same, "left_anti")
                      .unionByName(log.select(*columns).join(late, same, "left_semi")))
        versions = self._save(version_rows(events, key, self.attributes, self.attributes), f"{path}/versions")
        renewed = {"open": versions.where("next_lsn is null"), "unplaced": events.where("source_lsn is null")}
        for name, rows in renewed.items():
            if parts:
                rows = rows.unionByName(self._table(name, parts[-1:]).join(touched, same, "left_anti"))
            rows.write.parquet(f"{path}/{name}")
        seen.write.parquet(f"{path}/seen")
        versions.where("next_lsn is not null").withColumn("batch", F.lit(batch)).write.parquet(f"{path}/closed")
        late.select(F.col("_key").alias(key), F.lit(batch).alias("batch")).write.parquet(f"{path}/redone")
        found = Extended(**counts, versions=versions.count())
        self._commit([*parts, {"folder": folder}])
        for name in ("touched", "versions"):                    # only needed while the batch was made
            self._fs.delete(self._file(f"{path}/{name}"), True)
        return found
