"""Equi-joins of the star schema.

``inherit_from_parent`` copies a parent's columns onto each child row (order
context onto items and payments); children without a parent survive with NULLs.
``star_join`` attaches a dimension version's attributes through its surrogate key
(inner: facts without a version drop out). Both sides are keyed by unique or
near-unique ids, so adaptive execution can split a skewed child partition
without duplicating much of the other side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def inherit_from_parent(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str,
                        columns: Sequence[str]) -> DataFrame:
    """Left join adding ``columns`` of the parent whose ``parent_key`` equals the
    child's ``child_key``; one child row per matching parent row."""
    p = parent.select(F.col(parent_key).alias("_parent_key"), *columns)
    return child.join(p, child[child_key] == p["_parent_key"], "left").drop("_parent_key")


def star_join(fact: DataFrame, dim: DataFrame, sk: str, columns: Sequence[str],
              renamed: dict[str, str] | None = None) -> DataFrame:
    """Inner join of facts to dimension rows on the surrogate key ``sk``, adding
    ``columns`` of the dimension (renamed through ``renamed`` when given)."""
    renamed = renamed or {}
    d = dim.select(F.col(sk).alias("_sk"), *[F.col(c).alias(renamed.get(c, c)) for c in columns])
    return fact.join(d, fact[sk] == d["_sk"], "inner").drop("_sk")
