"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import new_work_dir
from tidemark.sources import read_table

# The ASCII white space that separates words: space, tab, line feed, vertical tab,
# form feed, carriage return. ``bytes.split()`` splits at the same six characters.
ASCII_SPACE = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def written(df: DataFrame, purpose: str, by: str | None = None) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Cuts the lineage: what follows survives lost executors without repeating the
    work, and every later reader sees the same rows. ``by`` names a column with few
    values, each of which gets its own folder.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").partitionBy(*[by] if by else []).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_remainder(doc_id: str | Column, modulus: int) -> Column:
    """CRC-32 of the id's decimal text, modulo ``modulus``; 0 for a null id.

    Splits documents into folds that stay the same in every run."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % modulus, F.lit(0))


def read_documents(spark, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents")


def join_by(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join on ``key``, where null matches null; the result has the left side's ``key``."""
    other = right.withColumnRenamed(key, f"__{key}")
    return left.join(other, F.col(key).eqNullSafe(F.col(f"__{key}")), how).drop(f"__{key}")


def few_at_a_time(batches: Iterator[pd.DataFrame], rows: int = 1000) -> Iterator[pd.DataFrame]:
    """The same rows in smaller frames, for work that needs many times a text's memory."""
    for batch in batches:
        for i in range(0, len(batch), rows):
            yield batch.iloc[i:i + rows].reset_index(drop=True)


def with_columns(df: DataFrame, new: dict[str, str], make: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """``df`` with the ``new`` columns (name and type), which ``make`` computes from each Arrow batch.

    A column of ``df`` that has the name of a new one is replaced."""
    names = {name.lower() for name in new}
    kept = [i for i, c in enumerate(df.columns) if c.lower() not in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), *make(batch)],
                                             [*(batch.schema.names[i] for i in kept), *new])

    columns = [f"`{df.schema[i].name}` {df.schema[i].dataType.simpleString()}" for i in kept]
    return df.mapInArrow(run, ", ".join([*columns, *(f"`{name}` {kind}" for name, kind in new.items())]))
