"""Spark session helpers.

Every job in tidemark is a plain DataFrame function; the helpers here only pin the
settings the warehouse relies on (UTC session zone, ANSI casts, adaptive execution)
and locate the shared working folder used for written intermediate tables and
streaming checkpoints.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the models rely on: timestamps are instants rendered in UTC, malformed
# casts fail the job, and adaptive execution re-plans joins and splits skewed
# partitions at run time.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


# Starting points for large inputs; a cluster's own settings take precedence.
# Adaptive execution sizes shuffle partitions from these targets at run time, so
# the static partition count only needs to be large enough for the biggest stage.
SCALE_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
}


def get_session(app_name: str = "tidemark", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the warehouse settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**SCALE_CONF, **REQUIRED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_required_conf(spark)
    return spark


def apply_required_conf(spark: SparkSession) -> None:
    """Pin the session settings the models depend on (idempotent)."""
    for k, v in REQUIRED_CONF.items():
        spark.conf.set(k, v)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Written intermediate tables, raw-log copies and streaming checkpoints live
    below it, so that executors lost mid-job can be replaced without losing
    state. There is deliberately no fallback to a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = path.get() if path.isDefined() else None
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return str(path).rstrip("/")


_open_scopes: list[list[str]] = []


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder, unique to this run."""
    path = f"{shared_dir(spark)}/tidemark-{purpose}-{uuid.uuid4().hex[:12]}"
    for scope in _open_scopes:
        scope.append(path)
    return path


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the work folders that jobs made inside the block once it ends, also after an error.

    Results read from these folders, so write or collect them before. Keep jobs outside whose
    tables shall stay, such as a published build. Jobs of other threads count as inside."""
    scope: list[str] = []
    _open_scopes.append(scope)
    try:
        yield
    finally:
        _open_scopes[:] = [s for s in _open_scopes if s is not scope]
        for name in scope:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
