"""Ingest runs over a folder of tables.

The ingest appends to a raw log and saves consumer positions. Each run works on a copy
of ``raw_changes`` (and, when it resumes, of ``consumer_positions``) in a new folder
under the shared one, so the tables it reads stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.sink import replay_problems
from tidemark.plans import queries as q
from tidemark.plans.build import build_warehouse as build
from tidemark.plans.build import build_models, quality_report
from tidemark.session import apply_required_conf, new_work_dir
from tidemark.sources import read_positions, read_raw, read_records
from tidemark.streaming.ingest import IngestPaths, file_records, run_ingest, write_raw_log
from tidemark.streaming.live import follow_sales, raw_log_stream, sales
from tidemark.streaming.strict import ingest_until_invalid as strict_ingest


def _records_path(sf_dir: str) -> str:
    return f"{sf_dir.rstrip('/')}/change_records*.parquet"


def prepare(spark: SparkSession, sf_dir: str, keep_positions: bool) -> IngestPaths:
    """A writable raw log (copy of ``raw_changes``) and, optionally, saved positions."""
    apply_required_conf(spark)
    work = new_work_dir(spark, "ingest")
    paths = IngestPaths(raw=f"{work}/raw_log", positions=f"{work}/positions",
                        quarantine=f"{work}/quarantine", checkpoint=f"{work}/checkpoint")
    write_raw_log(read_raw(spark, sf_dir), paths.raw, mode="errorifexists")
    if keep_positions:
        read_positions(spark, sf_dir).write.parquet(f"{paths.positions}/batch=-1")
    return paths


def ingest_change_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    paths = prepare(spark, sf_dir, keep_positions=True)
    return run_ingest(file_records(spark, _records_path(sf_dir)), paths, resume=True)


def replay_change_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    paths = prepare(spark, sf_dir, keep_positions=False)
    return run_ingest(file_records(spark, _records_path(sf_dir)), paths, resume=False)


def check_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    before = read_raw(spark, sf_dir)
    return replay_problems(before, replay_change_records(spark, sf_dir))


def warehouse_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    apply_required_conf(spark)
    m = build_models(read_raw(spark, sf_dir), new_work_dir(spark, "warehouse"))
    extra = {"check_source_contract": q.check_source_contract(spark, sf_dir),
             "check_replay": check_replay(spark, sf_dir)}
    return quality_report(m, extra)


def warehouse_after_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the new change records, rebuild every model from the grown raw log,
    and report the suite's verdict on the marts."""
    raw = ingest_change_records(spark, sf_dir)
    return build(raw, new_work_dir(spark, "warehouse"), on_violation="report")


def ingest_until_invalid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the new change records, each partition up to its first invalid one."""
    paths = prepare(spark, sf_dir, keep_positions=True)
    return strict_ingest(read_records(spark, sf_dir), read_positions(spark, sf_dir), paths, on_stop="report")


def live_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders and their value per hour and status, once the stream of the raw log is drained."""
    apply_required_conf(spark)
    work = new_work_dir(spark, "live-sales")
    follow_sales(raw_log_stream(spark, f"{sf_dir.rstrip('/')}/raw_changes*.parquet"), f"{work}/figures",
                 f"{work}/checkpoint").awaitTermination()
    return sales(spark, f"{work}/figures")
