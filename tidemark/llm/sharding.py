"""Even shards by histogram sort.

Documents are ordered by a hash of their text. To find the borders of the shards, all
partitions count the exact bytes below a few candidate keys; new candidates close in on
each border until its bytes are near enough to the goal. Equal texts share a key and
stay together, unless one text alone outweighs the tolerance; then the border falls
between its copies, by doc_id. With the borders known, each document moves once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import written

PROBES = 24             # candidate keys for each border and round
ROWS_PER_PART = 5_000   # documents numbered together within a shard


def count_passed(passed: Callable[[int], Column], n: int, first: int = 0) -> Column:
    """How many of ``n`` ordered borders a row has passed, by halving the choice."""
    if not n:
        return F.lit(first)
    half = n // 2
    return (F.when(passed(first + half), count_passed(passed, n - half - 1, first + half + 1))
            .otherwise(count_passed(passed, half, first)))


def _borders(rows: DataFrame, key: str, goals: list[float], tolerance: float) -> list[tuple[int, int | None]]:
    """For each goal a key below which about so many bytes lie.

    Gives (key, None), or (key, bytes below) where this one key holds the goal and
    neither of its ends is within ``tolerance``."""
    ends = rows.agg(F.min(key), F.max(key)).first()
    if ends[0] is None:
        return [(0, None)] * len(goals)
    spans = {i: (ends[0], ends[1]) for i in range(len(goals))}
    found: dict[int, tuple[int, int | None]] = {}
    while len(found) < len(goals):
        probes = sorted({low + (high - low) * j // PROBES + 1
                         for low, high in spans.values() for j in range(PROBES)}
                        | {high + 1 for _, high in spans.values() if high < (1 << 63) - 1}
                        | {low for low, _ in spans.values()})
        at = count_passed(lambda i: F.col(key) >= F.lit(probes[i]), len(probes))
        counted = {r["at"]: r for r in rows.groupBy(at.alias("at")).agg(
            F.sum("size").alias("size"), F.min(key).alias("low"), F.max(key).alias("high")).collect()}
        below, full = 0, []          # bins that hold rows: bytes before, bytes after, first and last key
        for i in range(len(probes) + 1):
            if i in counted:
                full.append((below, below + counted[i]["size"], counted[i]["low"], counted[i]["high"]))
                below += counted[i]["size"]
        for i, goal in enumerate(goals):
            if i in found:
                continue
            start, end, low, high = next((b for b in full if goal < b[1]), full[-1])
            if min(goal - start, abs(end - goal)) <= tolerance:
                found[i] = (low, None) if goal - start <= abs(end - goal) else (high + 1, None)
            elif low == high:
                found[i] = (low, start)
            spans[i] = (low, high)
        spans = {i: s for i, s in spans.items() if i not in found}
    return [found[i] for i in range(len(goals))]


def even_borders(rows: DataFrame, shards: int, tolerance: float) -> list[tuple[int, int | None]]:
    """Borders (code, doc_id) between ``shards`` shards of nearly equal bytes.

    ``rows`` has code, doc_id and size. A row lies beyond a border if its code is larger,
    or equal with a doc_id at or above the border's (None: any)."""
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    share = total / shards
    goals = [share * i for i in range(1, shards)]
    borders: list[tuple[int, int | None]] = []
    for goal, (code, below) in zip(goals, _borders(rows, "code", goals, tolerance * share)):
        if below is None:
            borders.append((code, None))
            continue
        same = rows.where((F.col("code") == code) & F.col("doc_id").isNotNull())
        own = same.agg(F.count("*"), F.sum("size")).first()
        if own[0] < 2:               # one document: the nearer of its ends
            last = below + (own[1] or 0)
            borders.append((code, None) if goal - below <= last - goal else (code + 1, None))
            continue
        doc_id, before = _borders(same, "doc_id", [goal - below], tolerance * share)[0]
        borders.append((code, doc_id if before is None or goal - below - before <= share / 2 else doc_id + 1))
    return borders


def shard(docs: DataFrame, shards: int, tolerance: float = 0.002) -> DataFrame:
    """Deal ``docs`` (doc_id, text and any other columns) into shards of equal bytes.

    A document weighs the UTF-8 bytes of its text plus 1; a null text weighs 1. Adds
    shard (0 to ``shards`` - 1), slot (its place in the shard, gapless from 0) and size.
    Shards differ by the tolerance (a share of their mean size) or by single documents,
    whichever is more. Repeated rows get slots of their own. Input columns named like
    the added ones are replaced.
    """
    sized = (docs.drop("shard", "slot", "size")
             .withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1))
    code = F.shiftright(F.xxhash64(F.coalesce("text", F.lit(""))), 1)
    keys = written(sized.select(code.alias("code"), "doc_id", "size"), "shard-keys")
    borders = even_borders(keys, shards, tolerance)

    def beyond(i: int) -> Column:
        at, doc_id = borders[i]
        if doc_id is None:
            return F.col("__code") >= F.lit(at)
        return ((F.col("__code") > F.lit(at))
                | ((F.col("__code") == F.lit(at)) & (F.coalesce("doc_id", F.lit(-(1 << 63))) >= F.lit(doc_id))))

    # Parts of a shard are numbered apart, each from where those before it end.
    parts = max(1, round(keys.count() / shards / ROWS_PER_PART))

    def place(rows: DataFrame) -> DataFrame:
        return (rows.withColumn("shard", count_passed(beyond, len(borders)).cast("int"))
                .withColumn("__part", F.pmod(F.xxhash64("doc_id", "__code", "size"), F.lit(parts))))

    before = Window.partitionBy("shard").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (place(keys.withColumnRenamed("code", "__code")).groupBy("shard", "__part")
               .agg(F.count("*").alias("n"))
               .select("shard", "__part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__first")))
    within = Window.partitionBy("shard", "__part").orderBy("__code", "doc_id")
    return (place(sized.withColumn("__code", code))
            .withColumn("slot", F.row_number().over(within) - 1)
            .join(offsets, ["shard", "__part"])
            .withColumn("slot", F.col("slot") + F.col("__first"))
            .select(*[c for c in sized.columns if c != "size"], "shard", "slot", "size"))
