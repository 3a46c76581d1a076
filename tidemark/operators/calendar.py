"""Calendar dimension and date keys.

``dim_date`` generates one row per day between two dates, inclusive. Its size is a
function of the bounds alone (16 years is 5,844 rows), so it is safe to broadcast.
``week`` is the ISO week while ``year`` is the calendar year, so 2021-01-03 is year
2021, week 53; ``day_of_week`` is ISO (Monday 1 .. Sunday 7).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_START = "2020-01-01"
DEFAULT_END = "2035-12-31"


def _check_bounds(start: str, end: str) -> None:
    s, e = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    if e < s:
        raise ValueError(f"calendar end {end} is before start {start}")


def date_sk(d: Column) -> Column:
    """``yyyyMMdd`` as an integer."""
    return F.date_format(d, "yyyyMMdd").cast("int")


def dim_date(spark: SparkSession, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive."""
    _check_bounds(start, end)
    days = spark.range(1).select(F.explode(F.sequence(
        F.to_date(F.lit(start)), F.to_date(F.lit(end)), F.expr("interval 1 day"))).alias("date"))
    dow = F.weekday("date") + F.lit(1)
    return days.select(
        date_sk(F.col("date")).alias("date_sk"),
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        F.date_format("date", "MMMM").alias("month_name"),
        F.weekofyear("date").alias("week"),
        F.dayofmonth("date").alias("day_of_month"),
        dow.alias("day_of_week"),
        dow.isin(6, 7).alias("is_weekend"),
    )


def attach_date_key(df: DataFrame, ts: str, out: str, start: str = DEFAULT_START,
                    end: str = DEFAULT_END) -> DataFrame:
    """Add the calendar key of ``ts``'s UTC date, NULL outside the calendar.

    ``date_sk`` is a pure function of the date, so this equals a left join to
    :func:`dim_date` on the date, without a join at all.
    """
    _check_bounds(start, end)
    d = F.to_date(F.col(ts))
    inside = (d >= F.to_date(F.lit(start))) & (d <= F.to_date(F.lit(end)))
    return df.withColumn(out, F.when(inside, date_sk(d)))
