"""Exact deduplication with a compressed exchange of fingerprints.

Documents are dealt into senders. Each sender tells every owner of a fingerprint range
which fingerprints it has, as a sorted Golomb-coded list; the owner answers with a
bitmap of those that some other sender has too. Only the documents behind a set bit
(or behind a repeat within their sender) can have copies, and only their texts are
shuffled and compared byte by byte.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import ASCII_SPACE, written

BITS = 48                      # of a fingerprint
LEAST_PER_SENDER = 20_000


def golomb_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Code sorted distinct whole numbers by their gaps.

    The Golomb divisor is a power of two near 0.69 of the mean gap. Returns its
    exponent, the quotients in unary (as many zeros, then a one) and the remainders."""
    if not len(values):
        return 0, b"", b""
    gaps = np.diff(values, prepend=-1) - 1
    k = max(0, int(math.log2(max(0.69 * (int(values[-1]) + 1) / len(values), 1))))
    unary = np.zeros(int((gaps >> k).sum()) + len(gaps), dtype=np.uint8)
    unary[np.cumsum((gaps >> k) + 1) - 1] = 1
    rest = (gaps[:, None] >> np.arange(k)) & 1
    return k, np.packbits(unary).tobytes(), np.packbits(rest.astype(np.uint8)).tobytes()


def golomb_decode(n: int, k: int, unary: bytes, rest: bytes) -> np.ndarray:
    """The ``n`` numbers behind a code."""
    if not n:
        return np.zeros(0, dtype=np.int64)
    ones = np.flatnonzero(np.unpackbits(np.frombuffer(unary, dtype=np.uint8)))[:n]
    quotients = np.diff(ones, prepend=-1) - 1
    bits = np.unpackbits(np.frombuffer(rest, dtype=np.uint8), count=n * k).reshape(n, k)
    gaps = (quotients << k) + (bits.astype(np.int64) << np.arange(k)).sum(axis=1)
    return np.cumsum(gaps + 1) - 1


def _owned(codes: np.ndarray, owners: int) -> Iterator[tuple[int, np.ndarray]]:
    """Sorted distinct codes by owner, counted from the start of the owner's range."""
    width = -(-(1 << BITS) // owners)
    codes = np.unique(codes)
    cuts = np.searchsorted(codes, np.arange(owners + 1, dtype=np.int64) * width)
    for owner in range(owners):
        if cuts[owner] < cuts[owner + 1]:
            yield owner, codes[cuts[owner]:cuts[owner + 1]] - owner * width


def suspects(codes: DataFrame, total: int) -> DataFrame:
    """Rows of ``codes`` (row, code) whose code occurs more than once: column row."""
    # Senders grow with the root of the input, so that lists stay long enough to code well.
    count = max(1, math.ceil(total / max(LEAST_PER_SENDER, 10 * math.sqrt(total))))
    dealt = codes.withColumn("sender", F.pmod(F.xxhash64("row"), F.lit(count)).cast("int"))

    def send(key, rows: pd.DataFrame) -> pd.DataFrame:
        out = [(key[0], owner, len(own), *golomb_encode(own))
               for owner, own in _owned(rows["code"].to_numpy(), count)]
        return pd.DataFrame(out, columns=["sender", "owner", "n", "k", "unary", "rest"])

    def answer(key, lists: pd.DataFrame) -> pd.DataFrame:
        own = [golomb_decode(m.n, m.k, m.unary, m.rest) for m in lists.itertuples()]
        codes, times = np.unique(np.concatenate(own), return_counts=True)
        shared = codes[times > 1]
        return pd.DataFrame({"sender": lists["sender"], "owner": key[0],
                             "bitmap": [np.packbits(np.isin(c, shared)).tobytes() for c in own]})

    def mark(key, rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        codes = rows["code"].to_numpy()
        distinct, times = np.unique(codes, return_counts=True)
        again = times > 1
        bitmaps, at = dict(zip(answers["owner"], answers["bitmap"])), 0
        for owner, own in _owned(codes, count):
            bits = np.unpackbits(np.frombuffer(bitmaps[owner], dtype=np.uint8), count=len(own))
            again[at:at + len(own)] |= bits.astype(bool)
            at += len(own)
        return pd.DataFrame({"row": rows["row"][np.isin(codes, distinct[again])]})

    answers = (dealt.groupBy("sender")
               .applyInPandas(send, "sender int, owner int, n int, k int, unary binary, rest binary")
               .groupBy("owner").applyInPandas(answer, "sender int, owner int, bitmap binary"))
    return (dealt.groupBy("sender").cogroup(answers.groupBy("sender"))
            .applyInPandas(mark, "row long"))


def find_copies(docs: DataFrame) -> DataFrame:
    """Group the documents (doc_id, text) whose texts differ in ASCII white space alone.

    Returns a row for each input row: doc_id, keep_id, group_size, kept and text_sha256
    (of the text without white space). The row with the longest original text stays,
    among equals that with the smallest doc_id (a null id comes last), and exactly one
    of repeated rows. Null and empty texts are equal.
    """
    bare = F.translate(F.coalesce("text", F.lit("")), ASCII_SPACE, "")
    texts = written(
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                    F.coalesce(F.length("text"), F.lit(0)).alias("points"), bare.alias("bare"))
        .withColumns({"sha": F.unhex(F.sha2(F.col("bare").cast("binary"), 256)),
                      "code": F.shiftrightunsigned(F.xxhash64("bare"), 64 - BITS)}), "bare-texts")
    found = suspects(texts.select("row", "code"), texts.count())
    order = F.struct((-F.col("points")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"),
                     "doc_id", "row")
    # Grouping by the text itself compares the bytes; copies are combined before the shuffle.
    groups = (texts.select("row", "doc_id", "points", "bare").join(found, "row")
              .groupBy("bare").agg(F.min(order).alias("keep"), F.count("*").alias("group_size"))
              .where("group_size > 1")
              .select(F.unhex(F.sha2(F.col("bare").cast("binary"), 256)).alias("sha"), "keep", "group_size"))
    return (texts.select("row", "doc_id", "sha").join(groups, "sha", "left")
            .select("doc_id",
                    F.when(F.col("keep").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                    (F.col("keep").isNull() | (F.col("keep.row") == F.col("row"))).alias("kept"),
                    F.lower(F.hex("sha")).alias("text_sha256")))
