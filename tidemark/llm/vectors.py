"""Embedding vectors as rows of whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import written


def in_steps(rows: DataFrame, vector: str, steps: int, levels: str, keep: list[str]) -> tuple[DataFrame, int]:
    """The columns ``keep`` and ``levels``, the vector in whole steps of 1/``steps``; and its length.

    Each component is rounded down. Rows whose vector is null or holds null or non-finite
    components are left out. Of vectors of several lengths, those of the commonest length
    stay, the longer one if two are equally common. The length is 0 if no row is left."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    kept = written(rows.where(F.col(vector).isNotNull() & finite).select(
        *keep, F.transform(vector, lambda c: F.floor(c.cast("double") * steps)).alias(levels)), "vectors")
    lengths = kept.groupBy(F.size(levels).alias("length")).count()
    commonest = lengths.agg(F.max(F.struct("count", "length")).alias("m"), F.count("*").alias("kinds")).first()
    if not commonest.kinds:
        return kept, 0
    length = commonest.m["length"]
    return (kept if commonest.kinds == 1 else kept.where(F.size(levels) == length)), length


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """An Arrow column of vectors of equal length as a table of int64."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64, copy=False).reshape(-1, length)
