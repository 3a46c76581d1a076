"""Publish builds of the warehouse under fixed names, each only once its checks pass.

All builds lie below one folder, each model in a folder of its own with a folder for
every build. Readers use views in the schemas ``stg``, ``int`` and ``marts``. Every view
reads the build that a further view, ``marts.live_build``, names. Replacing that one view
switches all models at once, so no reader sees tables of two builds together, and a build
that fails its checks is never seen at all.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.build import build_models, quality_report
from tidemark.plans.models import schema_of

# A build with a violation of these isn't published.
GATE = ("check_not_null", "check_unique", "check_accepted_values", "check_relationships", "check_version_start_unique",
        "check_one_current", "check_current_flag", "check_contiguous", "check_positive_interval")
LIVE = "`marts`.`live_build`"


def live_build(spark: SparkSession, root: str) -> int | None:
    """The build below ``root`` that readers see, or None while there is none."""
    if not spark.catalog.tableExists("marts.live_build"):
        return None
    live = spark.table("marts.live_build").first()                   # a single row
    return live["build"] if live["root"] == root else None


def go_live(spark: SparkSession, root: str, build: int, models: dict[str, DataFrame]) -> None:
    """Make readers of all ``models`` see this build, which lies below ``root``."""
    text = root.replace("\\", "\\\\").replace("'", "\\'")
    if live_build(spark, root) is None:
        for schema in ("stg", "int", "marts"):
            spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION '{text}/{schema}'")
        # Nothing is live until the last statement below.
        spark.sql(f"CREATE OR REPLACE VIEW {LIVE} AS SELECT CAST(NULL AS INT) AS build, '{text}' AS root")
        for name, model in models.items():
            schema, columns = schema_of(name), ", ".join(f"`{c}`" for c in model.columns)
            spark.sql(f"CREATE OR REPLACE VIEW `{schema}`.`{name}` AS SELECT {columns} FROM parquet.`{root}/{schema}/{name}` "
                      f"WHERE build = (SELECT build FROM {LIVE} WHERE root = '{text}')")
    spark.sql(f"CREATE OR REPLACE VIEW {LIVE} AS SELECT {int(build)} AS build, '{text}' AS root")


def publish(raw: DataFrame, root: str, build: int, checks: Iterable[str] = GATE) -> list[str]:
    """Build all models from ``raw`` as number ``build`` below ``root``, and publish them
    if none of ``checks`` finds a violation. Returns the names of the checks that do."""
    models = build_models(raw, root, path=f"{{schema}}/{{model}}/build={int(build)}")
    report = quality_report(models, names=checks).where(F.col("violations") > 0)
    failed = sorted(r["check"] for r in report.collect())            # one row a check
    if not failed:
        go_live(raw.sparkSession, root, build, models.all_models())
    return failed
