"""Mixing sources to target weights by Pareto order sampling.

A source's target says how often its documents should appear on average. The whole
part of that number is certain: each document gets so many copies. For the rest, each
document draws a random number u and ranks by

    (u / (1 - u)) / (p / (1 - p))

with p its inclusion probability. The documents of lowest rank get one more copy,
until the source's words reach the target.

Long documents are likelier to be drawn, since they show a model more context: the odds
p / (1 - p) are f * size ** lean. The factor f is common to a source and makes its
expected words equal the target. It changes no order, so ranks leave it out, and the cut
through them is f itself. The cut is found by counting words below candidate ranks in all
partitions, and only the few documents around it are looked at one by one.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import WORD, join_by, written

BINS = 1024            # candidate ranks between the bounds of each search
CLOSE = 5_000          # documents of a source around the cut that are looked at one by one


def targets(sizes: DataFrame, most: float) -> DataFrame:
    """Share the words of all sources by weight, none above ``most`` times its own.

    ``sizes`` has source, source_size and weight, one row a source. With sources in the
    order of their limit for each unit of weight, those before some point get their
    limit, and the others share what is left."""
    limit = F.col("source_size") * F.lit(float(most))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "source")      # one row a source
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = sizes.withColumn("limit", limit)
    rows = rows.withColumn(
        "level", (F.sum("source_size").over(everyone) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        / (F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    common = F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everyone)
    return (rows.withColumn("common", common)
            .withColumn("target", F.least("limit", F.coalesce(F.col("common") * F.col("weight"), "limit")))
            .drop("limit", "level", "common"))


def _cuts(ranked: DataFrame, wanted: DataFrame) -> DataFrame:
    """Bounds (low, high) of the ranks where each source's running words pass ``extra``,
    close enough to hold few documents, and the words ranked below: column below.

    ``ranked`` has source, at (0 to 1, in rank order) and size; ``wanted`` source and
    extra. Each round counts the words in equal steps between the bounds."""
    bounds = wanted.select("source", "extra", F.lit(0.0).alias("low"), F.lit(1.0).alias("high"),
                           F.lit(0).cast("long").alias("below"))
    while True:
        step = (F.col("high") - F.col("low")) / BINS
        inside = (join_by(ranked, bounds, "source").where("at >= low and at < high")
                  .withColumn("bin", F.least(F.floor((F.col("at") - F.col("low")) / step), F.lit(BINS - 1)))
                  .groupBy("source", "extra", "low", "high", "below", "bin")
                  .agg(F.sum("size").alias("words"), F.count("*").alias("rows")))
        running = Window.partitionBy("source").orderBy("bin")           # BINS rows a source
        found = (inside.withColumn("upto", F.col("below") + F.sum("words").over(running))
                 .where(F.col("upto") >= F.col("extra"))
                 .groupBy("source").agg(F.min(F.struct(
                     "bin", "extra", (F.col("low") + F.col("bin") * step).alias("low"),
                     F.when(F.col("bin") == BINS - 1, F.col("high"))
                     .otherwise(F.col("low") + (F.col("bin") + 1) * step).alias("high"),
                     (F.col("upto") - F.col("words")).alias("below"), "rows")).alias("cut")))
        bounds = written(found.select("source", "cut.*").drop("bin"), "rank-bounds")
        most = bounds.agg(F.max(F.when(step > 1e-12, F.col("rows")))).first()[0]
        if (most or 0) <= CLOSE:
            return bounds.drop("rows", "extra")
        bounds = bounds.drop("rows")


def mix(docs: DataFrame, most: int = 3, weights: tuple[float, ...] = (1, 2, 3), seed: int = 17,
        row: Column | None = None, lean: float = 0.5) -> DataFrame:
    """Decide how often each document (doc_id, text, source) enters the mix.

    Sources in code-point order, null last, weigh ``weights`` in turn. Returns all rows
    with row, doc_id, source, size (words), source_size, target (the source's, in words)
    and copies (0 to ``most``). A null text has size 0 and gets the whole copies only.
    The draw depends on doc_id and text, so reruns agree and repeated rows rank side by
    side. ``row`` is a column that numbers the rows, where the caller needs to find them again.
    ``lean`` says how fast the odds of a further copy grow with size; 0 treats all alike.
    """
    row = F.monotonically_increasing_id() if row is None else row
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    u = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = written(docs.select(row.alias("row"), "doc_id", "source",
                               size.alias("size"), u.alias("u")), "sizes")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())                 # one row a source
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    goals = written(targets(sources.withColumn("weight", weight), most)
                    .withColumn("ratio", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
                    .withColumn("whole", F.floor(F.col("ratio") + 1e-12).cast("int"))
                    .withColumn("part", F.greatest(F.col("ratio") - F.col("whole"), F.lit(0.0)))
                    .withColumn("extra", F.col("part") * F.col("source_size")), "targets")
    joined = join_by(rows, goals, "source")
    # Pareto ranks run from 0 without end; rank / (1 + rank) keeps their order within 0 to 1.
    odds = F.col("u") / (1 - F.col("u")) / F.pow("size", F.lit(float(lean)))
    ranked = (joined.where("part > 1e-9 and size > 0")
              .withColumn("at", odds / (1 + odds)).select("row", "source", "size", "at", "extra"))
    cuts = _cuts(ranked.select("source", "at", "size"),
                 goals.where("part > 1e-9").select("source", "extra"))
    placed = join_by(ranked, cuts, "source")
    sure = placed.where("at < low").select("row")

    def fill(near: pd.DataFrame) -> pd.DataFrame:
        """In rank order, take each document that brings the words nearer to the target."""
        near = near.sort_values(["at", "row"])
        left, taken = float(near["extra"].iloc[0] - near["below"].iloc[0]), []
        for row, words in zip(near["row"], near["size"]):
            if abs(left - words) < abs(left):
                taken.append(row)
                left -= words
        return pd.DataFrame({"row": taken}, dtype="int64")

    close = (placed.where("at >= low and at < high").select("source", "row", "at", "size", "extra", "below")
             .groupBy("source").applyInPandas(fill, "row long"))
    more = sure.union(close).withColumn("more", F.lit(1))
    return (joined.select("row", "doc_id", "source", "size", "source_size", "target", "whole")
            .join(more, "row", "left")
            .select("row", "doc_id", "source", "size", "source_size", "target",
                    (F.col("whole") + F.coalesce("more", F.lit(0))).alias("copies")))


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``mix`` decides, or not at all."""
    numbered = written(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-texts")
    copies = (mix(numbered, row=F.col("__row"), **options).where("copies > 0")
              .select(F.col("row").alias("__row"), F.col("copies").alias("__copies")))
    return (numbered.join(copies, "__row")
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
            .select(*docs.columns))
