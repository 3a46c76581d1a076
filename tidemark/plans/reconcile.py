"""Audit of the change log against dumps of the source tables, and repair of the log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.capture import dump_image, dump_of, to_records, with_offsets
from tidemark.operators.latest import log_position, top_one
from tidemark.spec import EntitySpec


def _compared(events: DataFrame, dump: DataFrame, spec: EntitySpec) -> DataFrame:
    """Each id with its dumped row and its logged state at the moment of every dump.

    Columns are dump_date, id, problem (null if both agree), differing, the dumped row's as
    d_..., the logged one's as l_..., and lsn_unknown: the latest event has no log position.

    Events and dumps meet by a running latest state: an event counts for the first dump
    after it, and each dump takes the latest of its own and all earlier events."""
    names = sorted(spec.attribute_names)
    dated = dump.where("dump_at is not null").withColumn("dump_date", F.to_date("dump_at"))
    dumps = [(r["dump_date"], r["cutoff"]) for r in                                  # one row a dump
             dated.groupBy("dump_date").agg(F.max("dump_at").alias("cutoff")).orderBy("cutoff").collect()]
    nothing = F.lit(None).cast("date")
    dumped = top_one(dated, ["dump_date", "id"], F.struct("dump_at"), keep=names).select(
        F.col("dump_date").alias("_date"), F.struct("id", *names).alias("dumped"))
    next_dump = F.coalesce(nothing, *[F.when(F.col("source_ts") <= F.lit(cutoff), F.lit(date)) for date, cutoff in dumps])
    kept = [*names, "is_deleted", "source_lsn", "position"]
    latest = top_one(events.where(F.col(spec.key).isNotNull()).withColumn("dump_date", next_dump)
                     .where("dump_date is not null").withColumn("position", log_position()),
                     ["dump_date", spec.key], F.col("position"), keep=kept)
    # At most one row for each id and dump is left, and each goes to the dumps from its own on.
    later = F.filter(F.array(nothing, *[F.lit(date) for date, _ in dumps]), lambda date: date >= F.col("dump_date"))
    state = top_one(latest.withColumn("seen", F.explode(later)), ["seen", spec.key], F.col("position"), keep=kept)
    logged = state.select(F.col("seen").alias("_seen"), F.col(spec.key).alias("_id"), "is_deleted",
                          F.col("source_lsn").isNull().alias("lsn_unknown"),
                          F.struct(F.col(spec.key).alias("id"), *names).alias("logged"))
    both = logged.join(dumped, (F.col("_seen") == F.col("_date")) & (F.col("_id") == F.col("dumped.id")), "full_outer")
    live = F.coalesce(~F.col("is_deleted"), F.lit(False))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"logged.{c}").eqNullSafe(F.col(f"dumped.{c}")), F.lit(c)) for c in names]))
    problem = (F.when(~live & F.col("dumped").isNotNull(), "not_logged").when(live & F.col("dumped").isNull(), "not_dumped")
               .when(live & (F.size(differing) > 0), "different"))
    return both.select(F.coalesce("_seen", "_date").alias("dump_date"), F.coalesce("_id", "dumped.id").alias("id"),
                       problem.alias("problem"), differing.alias("differing"), "dumped", "logged", "lsn_unknown")


def reconcile(events: DataFrame, dump: DataFrame, spec: EntitySpec) -> DataFrame:
    """Ids on which a dumped table and the log disagree, for every dump in ``dump``.

    The log's state is that of the instant the table was last read on the dump's day.
    Returns dump_date, entity, id, problem (not_logged, not_dumped or different) and
    differing, the names of the columns that differ."""
    return _compared(events, dump, spec).where("problem is not null").select(
        "dump_date", F.lit(spec.name).alias("entity"), "id", "problem",
        F.when(F.col("problem") == "different", F.col("differing")).alias("differing"))


def repairs(events: DataFrame, dump: DataFrame, spec: EntitySpec, on_date: str) -> DataFrame:
    """The changes that make the log agree with the dump of ``on_date``.

    Returns topic, id, op, before, after, source_lsn and source_ts. They carry the greatest
    log position known at the dump, so later changes still win. Where the latest event has
    none, which counts as the greatest, the repair has none either."""
    own = dump_of(dump, on_date)
    cutoff = F.lit(own.agg(F.max("dump_at")).first()[0]).cast("timestamp")
    greatest = (events.where(F.col(spec.key).isNotNull() & (F.col("source_ts") <= cutoff))
                .agg(F.max("source_lsn")).first()[0])
    op = F.element_at(F.create_map(*map(F.lit, ("not_logged", "c", "different", "u", "not_dumped", "d"))), F.col("problem"))
    lsn = F.when(~F.coalesce("lsn_unknown", F.lit(False)), F.lit(greatest))
    return _compared(events, own, spec).where("problem is not null").select(
        F.lit(spec.topic).alias("topic"), F.col("id").cast("bigint").alias("id"), op.alias("op"),
        F.when(F.col("problem") != "not_logged", dump_image(spec, "logged.")).alias("before"),
        F.when(F.col("problem") != "not_dumped", dump_image(spec, "dumped.")).alias("after"),
        lsn.cast("bigint").alias("source_lsn"), cutoff.alias("source_ts"))


def repair_records(changes: DataFrame, log: DataFrame, spec: EntitySpec) -> DataFrame:
    """The changes as wire records, with offsets above all that ``log`` holds of the topic.

    ``changes`` must be a written table, so that its rows get the same offsets every time."""
    top = log.where(F.col("kafka_topic") == spec.topic).agg(F.max("kafka_offset")).first()[0]
    numbered = changes.withColumn("_n", F.monotonically_increasing_id())
    # A negative transaction id can't be one of the source's.
    records = to_records(numbered, spec, tx_id=-1 - F.col("_n"), extra=("_n",))
    return with_offsets(records, F.lit(-1 if top is None else top) + 1 + F.col("_n"))
