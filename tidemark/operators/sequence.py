"""Previous and next row per key, in a given order, without one task per hot key.

A ``lag``/``lead`` window needs every row of a key in one partition. When one key
holds a large share of all rows (a product repriced by a bot all day), that is one
task holding a large share of the data. Here all keys take the same path:

1. :meth:`Segments.tag` range-partitions the rows by key and order into segments of
   about equal row counts and writes them with their segment number. A small key lies
   in one segment; a large one spreads over as many as it needs.
2. The window runs per key and segment.
3. Only the first and last row of each segment can have a neighbour elsewhere. They
   are aggregated (one row a segment) and looked up by segment number.

The result equals the plain per-key window for any input. Order columns are compared
ascending with NULLs last; NULL keys form one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import new_work_dir

SEG = "_seg"
PREV = "_prev"
NEXT = "_next"


def order_struct(order: Sequence[str]) -> Column:
    """A struct whose natural ordering is ``order`` ascending, NULLs last."""
    parts = []
    for c in order:
        parts += [F.col(c).isNull().alias(f"{c}__null"), F.col(c).alias(c)]
    return F.struct(*parts)


class Segments:
    """Segments shared by several neighbour passes over one input.

    :meth:`neighbors` can run any number of times on the tagged rows or on a filtered
    subset of them.
    """

    def __init__(self, keys: Sequence[str], order: Sequence[str]):
        self.keys, self.order = list(keys), list(order)

    def tag(self, df: DataFrame) -> DataFrame:
        """Write the rows with their segment number to the shared folder; read them back."""
        spark = df.sparkSession
        path = new_work_dir(spark, "segments")
        (df.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *self.keys,
                               *[F.col(c).asc_nulls_last() for c in self.order])
         .withColumn(SEG, F.spark_partition_id()).write.parquet(path))
        return spark.read.parquet(path)

    def neighbors(self, tagged: DataFrame, values: Sequence[str], prev: bool = True,
                  next_: bool = False) -> DataFrame:
        """Add ``_prev``/``_next`` structs of ``values`` to tagged rows."""
        vals, key = F.struct(*values), F.struct(*self.keys)
        w = Window.partitionBy(SEG, *self.keys).orderBy(*[F.col(c).asc_nulls_last() for c in self.order])
        row = F.struct(key.alias("k"), order_struct(self.order).alias("o"), vals.alias("v"))
        ends = tagged.groupBy(SEG).agg(F.min(row).alias("_first"), F.max(row).alias("_last"))
        by_segment = Window.orderBy(SEG)                     # one row a segment
        around = ends.select(SEG, F.lag("_last").over(by_segment).alias("_before"),
                             F.lead("_first").over(by_segment).alias("_after"))
        out = tagged
        if prev:
            out = out.withColumn(PREV, F.lag(vals).over(w))
        if next_:
            out = out.withColumn(NEXT, F.lead(vals).over(w))
        out = out.join(F.broadcast(around), SEG, "left")
        if prev:
            out = out.withColumn(PREV, F.coalesce(PREV, F.when(F.col("_before.k").eqNullSafe(key), F.col("_before.v"))))
        if next_:
            out = out.withColumn(NEXT, F.coalesce(NEXT, F.when(F.col("_after.k").eqNullSafe(key), F.col("_after.v"))))
        return out.drop("_before", "_after")


def with_neighbors(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   values: Sequence[str], prev: bool = True, next_: bool = False) -> DataFrame:
    """Add ``_prev`` and/or ``_next``: a struct of ``values`` from the neighbouring
    row of the same key in ``order`` (NULL for the first / last row)."""
    segs = Segments(keys, order)
    return segs.neighbors(segs.tag(df), values, prev, next_).drop(SEG)


def with_row_numbers(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``row_number``, counting from 1 within each key in ``order``.

    Rows are numbered within balanced segments. Only a segment's first key can have rows
    in earlier segments, and these are added up from one row a segment."""
    segments = Segments(keys, order)
    tagged, key = segments.tag(df), F.struct(*keys)
    per_key = tagged.groupBy(SEG, *keys).count().select(SEG, key.alias("k"), "count")
    ends = per_key.groupBy(SEG).agg(F.min("k").alias("_first"), F.max(F.struct("k", "count")).alias("_last"))
    by_segment = Window.orderBy(SEG)                                                 # one row a segment
    same_key = Window.partitionBy("_last.k").orderBy(SEG).rowsBetween(Window.unboundedPreceding, 0)
    upto = ends.withColumn("_upto", F.sum("_last.count").over(same_key))
    earlier = upto.select(SEG, "_first", F.lag("_last.k").over(by_segment).alias("_before"),
                          F.lag("_upto").over(by_segment).alias("_rows"))
    within = F.row_number().over(Window.partitionBy(SEG, *keys).orderBy(*[F.col(c).asc_nulls_last() for c in order]))
    carried = F.when(key.eqNullSafe(F.col("_before")), F.col("_rows")).otherwise(0)
    return (tagged.withColumn("row_number", within.cast("long")).join(F.broadcast(earlier), SEG)
            .withColumn("row_number", F.col("row_number") + carried).drop(SEG, "_first", "_before", "_rows"))
