"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a codebook.

Vectors are cut into equal parts, and each part position has a codebook, trained by
Lloyd's rounds. The parts live with the owners of their entry: they are dealt out by
position, entry and a salt, so that an entry with very many members has many owners. In a
round, the owners add up their members, the entries move to the means, and each member
looks for its nearest entry where it is. Members that keep their entry stay in place; only
those that change it migrate to their new owners in the next shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import with_columns, written
from tidemark.llm.vectors import in_steps, matrix

LEVELS = "__levels"
EXACT = 1 << 22            # components below this have distances that a double holds exactly


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``entries`` for each row of ``parts``, and its squared distance.

    Distances are exact whole numbers, and the first of equally near entries counts."""
    large = max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0)) >= EXACT
    kind = object if large else np.float64
    p, e = parts.astype(kind), entries.astype(kind)
    apart = (e * e).sum(axis=1) - 2 * (p @ e.T)
    best = apart.argmin(axis=1) if len(p) else np.zeros(0, dtype=np.int64)
    return best, (apart[np.arange(len(p)), best] + (p * p).sum(axis=1)).astype(np.int64)


def first_codebooks(vectors: DataFrame, order: str, parts: int, entries: int) -> np.ndarray:
    """The parts of the vectors of lowest ``order``: an array of part, entry, place."""
    ids = vectors.select(order).orderBy(F.col(order).asc_nulls_last()).limit(entries)
    last = ids.agg(F.max(order).alias("last"), F.count(F.when(F.col(order).isNull(), 1)).alias("nulls")).first()
    low = vectors if last["nulls"] else vectors.where(F.col(order) <= F.lit(last["last"]))
    rows = low.select(order, LEVELS).orderBy(F.col(order).asc_nulls_last(), LEVELS).limit(entries).collect()
    table = np.array([r[LEVELS] for r in rows], dtype=np.int64)
    return np.stack(np.split(table, parts, axis=1))


def _assigned(members: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Members (position, entry, salt, part) with the entry that is nearest now, and moved:
    whether it is another one than before."""

    def make(batch: pa.RecordBatch) -> list[pa.Array]:
        position, before = batch["position"].to_numpy(), batch["entry"].to_numpy()
        values, entry = matrix(batch["part"], codebooks.shape[2]), np.zeros(len(batch), dtype=np.int32)
        for p in np.unique(position):
            entry[position == p] = nearest(values[position == p], codebooks[p])[0]
        return [pa.array(entry), pa.array(entry != before)]

    return with_columns(members, {"entry": "int", "moved": "boolean"}, make)


def _means(members: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry moved to the mean of its members, rounded down; an unused entry stays.

    One row for each entry reaches the driver."""
    sums = [F.sum(F.get("part", F.lit(i))).alias(f"s{i}") for i in range(codebooks.shape[2])]
    out = codebooks.copy()
    for row in members.groupBy("position", "entry").agg(F.count("*").alias("n"), *sums).collect():
        out[row["position"], row["entry"]] = [total // row["n"] for total in row[3:]]
    return out


def train(vectors: DataFrame, order: str, length: int, parts: int = 4, entries: int = 256,
          rounds: int = 4) -> np.ndarray:
    """Codebooks for the vectors in column ``__levels``: an array of part, entry, place.

    They start as the ``entries`` vectors of lowest ``order`` and take ``rounds`` rounds."""
    if length % parts:
        raise ValueError(f"vectors of length {length} can't be cut into {parts} equal parts")
    codebooks = first_codebooks(vectors, order, parts, entries)
    width = length // parts
    # With so many owners for an entry, even one that has all parts of a position is spread evenly.
    owners = -(-int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")) // parts)
    cut = F.explode(F.array(*[F.struct(F.lit(p).alias("position"), F.slice(LEVELS, p * width + 1, width).alias("part"))
                              for p in range(parts)]))
    members = (vectors.select(F.pmod(F.monotonically_increasing_id(), F.lit(owners)).cast("int").alias("salt"),
                              cut.alias("own"))
               .select("own.position", F.lit(-1).alias("entry"), "salt", "own.part"))
    resident = None
    for _ in range(rounds):
        if resident is None:
            moved = _assigned(members, codebooks)
        else:
            placed = written(_assigned(members, codebooks), "code-members", by="moved")
            resident, moved = placed.where("not moved").drop("moved"), placed.where("moved")
        arrived = written(moved.drop("moved").repartition("position", "entry", "salt"), "code-arrivals")
        members = arrived if resident is None else resident.unionByName(arrived)
        resident = members
        codebooks = _means(members, codebooks)
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vectors`` with code, the nearest entries in part order as two hexadecimal digits
    each, and error, the squared distances from them added up."""
    parts, _, width = codebooks.shape

    def make(batch: pa.RecordBatch) -> list[pa.Array]:
        values = matrix(batch[LEVELS], parts * width)
        found = [nearest(values[:, p * width:(p + 1) * width], codebooks[p]) for p in range(parts)]
        digits = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8).tobytes().hex()
        codes = [digits[i:i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
        return [pa.array(codes, type=pa.string()), pa.array(sum(error for _, error in found))]

    return with_columns(vectors, {"code": "string", "error": "long"}, make)


def compress(rows: DataFrame, vector: str = "embedding", order: str = "vec_id", keep: tuple[str, ...] = ("label",),
             steps: int = 1024, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Train codebooks on all vectors of ``rows``, rounded down to steps of 1/``steps``, and encode them.

    Returns ``order``, the columns ``keep``, code and error; and the codebooks. Rows
    without a finite vector are left out, repeated rows and ids stay, and null ids come
    last in the order. With fewer vectors than ``entries``, the codebooks are shorter;
    without any, they are empty."""
    if entries > 256:
        raise ValueError("a code has two hexadecimal digits for each part, so at most 256 entries")
    vectors, length = in_steps(rows, vector, steps, LEVELS, [order, *keep])
    if not length:
        return (vectors.select(order, *keep, F.lit("").alias("code"), F.lit(0).cast("long").alias("error")).limit(0),
                np.zeros((parts, 0, 0), dtype=np.int64))
    codebooks = train(vectors, order, length, parts, entries, rounds)
    return encode(vectors, codebooks).drop(LEVELS), codebooks
