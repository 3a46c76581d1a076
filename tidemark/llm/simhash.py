"""Near-duplicate groups by SimHash fingerprints.

Fingerprints within a few bits of each other are linked. Vantage-point trees, grown on
a bounded sample, split the space by Hamming distance: at each node, fingerprints near
the vantage point go one way and the others the other way.

A single tree over all 64 bits would have to copy every fingerprint near a border to
both sides, nearly half of them at each level. So the bits are divided among
``radius + 1`` trees. Of two linked fingerprints at least one tree sees no difference,
and takes both to the same leaf without any copies. Leaves are searched in parallel over
all bits. A leaf that holds too many is split further by full distance: by the triangle
inequality two linked fingerprints differ in their distance to the vantage point by at
most the radius, so those next to the border are searched on both sides and the rest of
the other branch is pruned. In a dense group most fingerprints lie next to any border, so
it is searched unsplit. Its size has no limit: a leaf too large for one task is dealt into
blocks, and each pair of blocks is a search of its own. Connected components join the
findings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import written

SEED = 42
SAMPLE = 65_536        # fingerprints that shape the tree; they decide no link
LEAF = 4_096           # distinct fingerprints a leaf is meant to hold
MOST_LEAVES = 16_384   # of a tree; larger inputs split further inside the leaves' tasks
BLOCK = 32_768         # fingerprints of a block; a search takes two blocks at most
MOST_TASKS = 16_384    # for the searches of pairs of blocks


def _shingle_hashes(text: str | None, size: int) -> list[int]:
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return []
    joined = b" ".join(words)
    if len(words) <= size:
        return [xxhash.xxh64_intdigest(joined, SEED)]
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-size] + 1])
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[size - 1:].tolist())]


def fingerprints_of(texts, shingle: int) -> np.ndarray:
    """Unsigned 64-bit SimHash of each text: a bit is set if over half the hashes of the
    text's word shingles (repeats included) have it. A text without words has 0."""
    hashes = [_shingle_hashes(t, shingle) for t in texts]
    sizes = np.array([len(h) for h in hashes], dtype=np.int64)
    out = np.zeros(len(hashes), dtype=np.uint64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return out
    flat = np.concatenate([np.array(hashes[i], dtype=np.uint64) for i in full])
    starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
    half = sizes[full].astype(np.uint64)
    low = np.uint64(0xFFFFFFFF)
    found = np.zeros(len(full), dtype=np.uint64)
    for bit in range(32):      # counts bits ``bit`` and ``bit + 32`` in one sum
        both = np.add.reduceat((flat >> np.uint64(bit)) & np.uint64(0x0000000100000001), starts)
        found |= ((both & low) * np.uint64(2) > half).astype(np.uint64) << np.uint64(bit)
        found |= ((both >> np.uint64(32)) * np.uint64(2) > half).astype(np.uint64) << np.uint64(bit + 32)
    out[full] = found
    return out


def fingerprinted(docs: DataFrame, shingle: int, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs`` and the SimHash of its text as a long, column __code.

    The result is written to the shared folder, so that each text is hashed once."""

    @F.pandas_udf("long")
    def code(texts: pd.Series) -> pd.Series:
        step = 500             # keeps the shingle hashes of a few texts in memory
        parts = [fingerprints_of(texts.iloc[i:i + step], shingle) for i in range(0, len(texts), step)]
        return pd.Series(np.concatenate(parts).view(np.int64) if parts else np.zeros(0, np.int64))

    return written(docs.withColumn("__code", code("text")).select(*columns, "__code"), "fingerprints")


def distances(codes: np.ndarray, code) -> np.ndarray:
    return np.bitwise_count(codes ^ code)


@dataclass(frozen=True)
class Node:
    point: np.uint64
    near: int              # a code at this distance from the point is on the near side
    inner: object          # Node, or the number of a leaf
    outer: object


def _sides(distance: np.ndarray, near: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Which codes belong to the near and to the far side of a border.

    Of two codes within ``radius`` of each other on different sides, one lies in the
    copied strip, so the two always share a side."""
    into_far = (radius - 1) // 2
    into_near = radius - 2 - into_far
    return distance <= near + 1 + into_near, distance >= near - into_far


def _border(codes: np.ndarray, radius: int, draw) -> tuple[np.uint64, int] | None:
    """A vantage point and a distance that split the codes with little to copy.

    None if no split saves a quarter of the comparisons, which grow with the square of a
    side. So copies can't pile up from split to split."""
    best = None
    for point in draw.choice(codes, min(12, len(codes)), replace=False):
        counts = np.bincount(distances(codes, point), minlength=66)
        below = np.cumsum(counts)
        for near in range(64):
            if not 0.25 * len(codes) <= below[near] <= 0.75 * len(codes):
                continue
            near_side, far_side = _sides(np.arange(66), near, radius)
            sizes = counts[near_side].sum(), counts[far_side].sum()
            cost = sizes[0] ** 2 + sizes[1] ** 2
            if cost <= 0.75 * len(codes) ** 2 and (best is None or cost < best[0]):
                best = cost, point, near
    return best and best[1:]


def grow(sample: np.ndarray, leaves: int, seed: int = 3):
    """A tree of about ``leaves`` leaves that keeps equal codes together."""
    draw, number = np.random.default_rng(seed), iter(range(len(sample) + 1))
    least = max(len(sample) / max(leaves, 1), 4)

    def node(codes: np.ndarray):
        border = _border(codes, 0, draw) if len(codes) > 1.5 * least else None
        if border is None:
            return next(number)
        near_side, far_side = _sides(distances(codes, border[0]), border[1], 0)
        return Node(border[0], border[1], node(codes[near_side]), node(codes[far_side]))

    return node(sample)


def route(tree, codes: np.ndarray) -> np.ndarray:
    """The leaf of each code."""
    leaf = np.empty(len(codes), dtype=np.int64)

    def walk(branch, rows: np.ndarray) -> None:
        if not isinstance(branch, Node):
            leaf[rows] = branch
        elif len(rows):
            near = distances(codes[rows], branch.point) <= branch.near
            walk(branch.inner, rows[near])
            walk(branch.outer, rows[~near])

    walk(tree, np.arange(len(codes)))
    return leaf


def links(codes: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.uint64]]:
    """Groups of linked codes among distinct ``codes``, each with one member as its root.

    Large sets are split by distance, where a pair meets on at least one side, if that
    saves comparisons. A search from each code looks only at those not yet reached, so
    no list of pairs arises."""
    if len(codes) > 2 * LEAF and (border := _border(codes, radius, np.random.default_rng(len(codes)))):
        for side in _sides(distances(codes, border[0]), border[1], radius):
            yield from links(codes[side], radius)
        return
    left = codes
    while len(left):
        root, left = left[0], left[1:]
        group, queue = [], [root]
        while queue and len(left):
            near = distances(left, queue.pop()) <= radius
            if near.any():
                reached = left[near]
                group.append(reached)
                queue.extend(reached)
                left = left[~near]
        if group:
            yield np.concatenate(group), root


def _searches(codes: DataFrame, radius: int) -> DataFrame:
    """Which fingerprints are searched together: those that agree in tree, leaf, low and high.

    Two linked fingerprints meet in at least one search. ``low`` and ``high`` are the two
    blocks of a large leaf; a leaf for a single search has only block 0."""
    total = codes.count()
    leaves = min(MOST_LEAVES, max(1, round(total / LEAF)))
    sampled = codes.where(F.pmod(F.xxhash64("code", F.lit(1)), F.lit(1 << 30))
                          < int((1 << 30) * min(1.0, SAMPLE / max(total, 1))))
    sample = np.sort(sampled.limit(2 * SAMPLE).toPandas()["code"].to_numpy(dtype=np.int64)).view(np.uint64)
    masks = [np.uint64(sum(1 << bit for bit in range(i, 64, radius + 1))) for i in range(radius + 1)]
    trees = [grow(sample & mask, leaves) for mask in masks]

    def blocks_of(tree, mask) -> np.ndarray:
        """The number of blocks of each leaf, by its share of the sample."""
        sizes = np.bincount(route(tree, sample & mask), minlength=1) * (total / max(len(sample), 1))
        return np.where(sizes <= 2 * BLOCK, 1, np.ceil(sizes / BLOCK)).astype(np.int64)

    blocks = [blocks_of(tree, mask) for tree, mask in zip(trees, masks)]

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["code"].to_numpy(dtype=np.int64).view(np.uint64)
            mixed = batch["mixed"].to_numpy(dtype=np.int64)
            for number, (tree, mask, counts) in enumerate(zip(trees, masks, blocks)):
                leaf = route(tree, own & mask)
                count = counts[leaf]
                block = mixed % count
                for step in range(1, max(2, count.max(initial=1))):     # a block meets every other one
                    rows = np.flatnonzero((count > step) | (step == 1))
                    other = (block[rows] + step) % count[rows]
                    yield pd.DataFrame({"tree": number, "leaf": leaf[rows], "low": np.minimum(block[rows], other),
                                        "high": np.maximum(block[rows], other), "code": own[rows].view(np.int64)})

    sent = (codes.select("code", F.xxhash64("code").alias("mixed"))
            .mapInPandas(send, "tree int, leaf long, low long, high long, code long"))
    pairs = int(sum((count * (count - 1) // 2).sum() for count in blocks))
    if pairs:              # these take long for their few bytes, so Spark must not merge their tasks
        usual = int(codes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sent = sent.repartition(max(usual, min(pairs, MOST_TASKS)), "tree", "leaf", "low", "high")
    return sent


def _linked_pairs(codes: DataFrame, radius: int) -> DataFrame:
    """Pairs (a, b) of linked fingerprints whose connected components are all groups."""

    def search(together: pd.DataFrame) -> pd.DataFrame:
        own = np.unique(together["code"].to_numpy(dtype=np.int64)).view(np.uint64)
        found = list(links(own, radius))
        if not found:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        return pd.DataFrame({"a": np.concatenate([g for g, _ in found]).view(np.int64),
                             "b": np.repeat(np.array([r for _, r in found], dtype=np.uint64),
                                            [len(g) for g, _ in found]).view(np.int64)})

    return (_searches(codes, radius).groupBy("tree", "leaf", "low", "high")
            .applyInPandas(search, "a long, b long").distinct())


def components(pairs: DataFrame) -> DataFrame:
    """Connected components of ``pairs`` (a, b): (node, root), root the smallest node.

    Alternates large-star and small-star steps: every node hands its neighbours on to
    the smallest one until all point at the root. Only sums and joins by node, so a
    node with very many neighbours is combined before it is shuffled."""
    edges, before = written(pairs.where("a <> b"), "links"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .distinct())
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        small = (down.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", F.col("m").alias("b"))).distinct())
        edges = written(small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def group(codes: DataFrame, radius: int) -> DataFrame:
    """Link fingerprints at ``radius`` or fewer differing bits.

    ``codes`` has doc_id and code, a row for each document. Returns a row for each
    distinct fingerprint: code, root (a fingerprint that names the group) and
    component_id, the smallest doc_id of the group (null if none has an id). Equal
    fingerprints are always one group, however many share it."""
    own = written(codes.groupBy("code").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    found = components(_linked_pairs(own.select("code"), radius))
    named = (own.join(found, own["code"] == found["node"], "left")
             .select("code", "first_id", F.coalesce("root", "code").alias("root")))
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return named.select("code", "root").join(smallest, "root")


def keep_first(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """``docs`` with one document of each group: the smallest doc_id, a null id last.

    Of repeated rows with that id one stays."""
    rows = fingerprinted(docs.withColumn("__row", F.monotonically_increasing_id()), shingle,
                         [*docs.columns, "__row"])
    codes = rows.select("doc_id", "__row", F.col("__code").alias("code"))
    first = (codes.join(group(codes, radius), "code").groupBy("root")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row")).alias("first"))
             .select("first.__row"))
    return rows.join(first, "__row", "left_semi").select(*docs.columns)
