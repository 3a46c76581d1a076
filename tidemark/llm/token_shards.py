"""Token ids in grammar-compressed shards.

Texts are encoded, ordered by doc_id and cut into blocks. Each block is compressed in
the manner of Re-Pair: the most frequent pairs of neighbouring symbols become new
symbols, again and again. A block stores its rules and how many ids each symbol stands
for, so a reader finds any range of ids of any document without expanding the rest.

The format is a Parquet table with a row for each block:

    shard, block    order of the blocks; documents ascend by doc_id through them
    doc_ids         documents of the block
    n_tokens        ids of each document, its end id included
    n_symbols       symbols of each document
    rules           pairs of symbols, uint16; rule i defines symbol FIRST_RULE + i
    rule_tokens     ids that each rule stands for, uint32
    symbols         all documents' symbols, uint16
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FIRST_RULE = 50_257        # ids below are the tokenizer's
MOST_SYMBOLS = 1 << 16     # so that a symbol takes two bytes
END_ID = 0
BLOCK_TOKENS = 1_000_000   # a block ends with the document that reaches this
ROUNDS = 6
PAIRS_PER_ROUND = 2_500
LEAST_USES = 12            # a pair that occurs less often costs more than it saves
CACHED = 800_000           # encoded parts of words that a worker process remembers
TOGETHER = 16_000_000      # characters of texts encoded at once

SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LETTERS = "a-zA-ZÀ-ÖØ-öø-ɏ"
# The byte-level tokenizer never joins ids across a blank that starts a word, so texts are cut there; before
# every blank, which is faster, where none stands within other white space.
WORD_START = f" ([^{SPACES}])"
INNER_BLANK = f"[{SPACES}] ([{SPACES}]|$)"
# Where the tokenizer splits pieces of Latin letters, ASCII digits, signs and white space alone; \0 stands
# between pieces. Parts are shared by many pieces: "word", "word," and "(word" differ in their signs only.
NOT_PLAIN = f"[^\t-\r -~{LETTERS}]"
PARTS = re.compile(f"\0|'(?:s|t|re|ve|m|ll|d)| ?[{LETTERS}]+| ?[0-9]+| ?[^\0\t-\r 0-9{LETTERS}]+"
                   "|[\t-\r ]+(?![^\0\t-\r ])|[\t-\r ]+").findall

BLOCKS = ("shard long, block int, doc_ids array<long>, n_tokens array<long>, n_symbols array<int>, "
          "rules binary, rule_tokens binary, symbols binary")

_encoders: dict[str, "Encoder"] = {}       # one for each tokenizer file and worker process


def _regrouped(runs: pa.Array, ends: np.ndarray) -> pa.Array:
    """Neighbouring byte strings joined; ``ends`` has the number of strings before the end of each group."""
    offsets = np.frombuffer(runs.buffers()[1], dtype=np.int32)[np.append(0, ends)]
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), runs.buffers()[2]])


class Encoder:
    """Encodes texts to little-endian uint32 ids.

    Of the texts given together, each distinct piece is put together once from its parts. New parts are
    encoded many at a time and remembered, until there are more than ``CACHED``."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # The model alone encodes what needs no further splitting, once its bytes are named as in the vocabulary.
        self.model = Tokenizer(self.tokenizer.model)
        named = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.names = {i: named(chr(i))[0][0] for i in range(ord("ɏ") + 1)}
        # Nothing merges across a character that no longer token contains.
        vocabulary = self.tokenizer.get_vocab()
        alone = vocabulary.keys() - set("".join(token for token in vocabulary if len(token) > 1))
        self.border = next(chr(i) for i in range(9) if self.names[i] in alone)
        self.border_id = vocabulary[self.names[ord(self.border)]]
        self.forget()

    def forget(self) -> None:
        self.known = defaultdict(None, {"\0": 0})         # numbers the parts as they come
        self.known.default_factory = self.known.__len__
        self.ids = pa.array([b""], pa.binary())

    def remembered(self, parts: list[str], encode: Callable[[list[str]], pa.Array]) -> pa.Array:
        """The ids of each part; ``encode`` is given those not met before."""
        before = len(self.known)
        at = np.fromiter(map(self.known.__getitem__, parts), dtype=np.int64, count=len(parts))
        if new := [*islice(reversed(self.known), len(self.known) - before)][::-1]:
            self.ids = pa.concat_arrays([self.ids, encode(new)])
        return self.ids.take(pa.array(at))

    def by_model(self, parts: list[str]) -> pa.Array:
        joined = [(self.border.join(parts[i:i + 100]) + self.border).translate(self.names)
                  for i in range(0, len(parts), 100)]
        ids = np.concatenate([np.array(e.ids, dtype="<u4")
                              for e in self.model.encode_batch_fast(joined, add_special_tokens=False)])
        ends = np.flatnonzero(ids == self.border_id)
        offsets = np.append(0, ends - np.arange(len(ends))).astype(np.int32) * 4
        return pa.Array.from_buffers(pa.binary(), len(ends), [
            None, pa.py_buffer(offsets), pa.py_buffer(ids[ids != self.border_id])])

    def by_tokenizer(self, texts: list[str]) -> pa.Array:
        return pa.array([array("I", e.ids).tobytes() for e in
                         self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)], pa.binary())

    def encode_pieces(self, pieces: pa.Array) -> pa.Array:
        other = pc.match_substring_regex(pieces, NOT_PLAIN)
        plain = pc.if_else(other, "", pieces).to_numpy(zero_copy_only=False)
        parts = pa.array(PARTS("\0".join(plain) + "\0"), pa.string()).dictionary_encode()
        distinct = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = self.remembered(distinct, self.by_model).take(parts.indices)
        ids = _regrouped(ids, np.flatnonzero(parts.indices.to_numpy() == distinct.index("\0")) + 1)
        others = pieces.filter(other).to_pylist()
        return pc.replace_with_mask(ids, other, self.remembered(others, self.by_tokenizer)) if others else ids

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > CACHED:
            self.forget()
        # Names of special tokens also split the text around them, so such texts are encoded whole.
        whole = [i for i, t in enumerate(texts) if "\0" in t or any(name in t for name in self.special)]
        others = texts.copy()
        for i in whole:
            others[i] = ""
        plain = pa.array(others, pa.string())
        inner = pc.match_substring_regex(plain, INNER_BLANK)
        marked = pc.replace_with_mask(pc.replace_substring(plain, " ", "\0 "), inner,
                                      pc.replace_substring_regex(plain.filter(inner), WORD_START, "\0 \\1"))
        cut = pc.split_pattern(marked, "\0")
        pieces = cut.flatten().dictionary_encode()
        ids = self.encode_pieces(pieces.dictionary).take(pieces.indices)
        encoded = _regrouped(ids, cut.offsets.to_numpy()[1:]).to_pylist()
        for i in whole:
            encoded[i] = array("I", self.tokenizer.encode(texts[i], add_special_tokens=False).ids).tobytes()
        return encoded


def encoder(path: str) -> Encoder:
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def compress(ids: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace frequent pairs by new symbols.

    ``last`` marks the final id of each document; no symbol spans two documents.
    Returns the symbols, their ``last`` marks and the rules (pairs of symbols)."""
    symbols, last, rules = ids.astype(np.uint32), last.copy(), []
    first = FIRST_RULE
    for _ in range(ROUNDS):
        if len(symbols) < 2 or first >= MOST_SYMBOLS:
            break
        pairs = (symbols[:-1] << np.uint32(16)) | symbols[1:]
        kinds, uses = np.unique(pairs[~last[:-1]], return_counts=True)
        often = np.flatnonzero(uses >= LEAST_USES)
        often = often[np.argsort(-uses[often], kind="stable")][:min(PAIRS_PER_ROUND, MOST_SYMBOLS - first)]
        if not len(often):
            break
        chosen = kinds[often]
        # A table of slots finds the rule of a pair; of rules that meet in a slot the most frequent stays.
        slot = lambda p: (p * np.uint32(2654435761)) >> np.uint32(12)
        table = np.full(1 << 20, -1, dtype=np.int32)
        table[slot(chosen)[::-1]] = np.arange(len(chosen))[::-1]
        rule = table.take(slot(pairs))
        at = np.flatnonzero(rule >= 0)
        at = at[(chosen[rule[at]] == pairs[at]) & ~last[at]]
        # Of overlapping pairs in a row, every other one is replaced.
        starts = np.diff(at, prepend=-2) != 1
        at = at[(at - at[starts][np.cumsum(starts) - 1]) % 2 == 0]
        symbols[at] = first + rule[at]
        last[at] = last[at + 1]
        keep = np.ones(len(symbols), dtype=bool)
        keep[at + 1] = False
        symbols, last = symbols[keep], last[keep]
        rules.append(np.stack([chosen >> np.uint32(16), chosen & np.uint32(0xFFFF)], axis=1))
        first += len(chosen)
    return symbols, last, np.concatenate(rules) if rules else np.zeros((0, 2), dtype=np.uint32)


def _lengths(rules: np.ndarray) -> np.ndarray:
    """How many ids each rule stands for. Rules refer to earlier ones only."""
    sizes = [1] * len(rules)
    for i, (a, b) in enumerate(rules.tolist()):
        sizes[i] = ((sizes[a - FIRST_RULE] if a >= FIRST_RULE else 1)
                    + (sizes[b - FIRST_RULE] if b >= FIRST_RULE else 1))
    return np.array(sizes, dtype=np.uint32)


class Block:
    """A stored block, ready to be read."""

    def __init__(self, row) -> None:
        self.symbols = np.frombuffer(row["symbols"], dtype="<u2").astype(np.int64)
        rules = np.frombuffer(row["rules"], dtype="<u2").astype(np.int64).reshape(-1, 2)
        rule_tokens = np.frombuffer(row["rule_tokens"], dtype="<u4").astype(np.int64)
        self.sizes = np.concatenate([np.ones(FIRST_RULE, dtype=np.int64), rule_tokens])
        self.ends = np.cumsum(np.asarray(row["n_symbols"], dtype=np.int64))
        # The ids of every symbol in one array, found by expanding all rules step by step.
        ids = np.arange(FIRST_RULE, FIRST_RULE + len(rules))
        while (large := ids >= FIRST_RULE).any():
            times = 1 + large
            at = (np.cumsum(times) - times)[large]
            pair = rules[ids[large] - FIRST_RULE]
            ids = np.repeat(ids, times)
            ids[at], ids[at + 1] = pair[:, 0], pair[:, 1]
        self.expanded = np.concatenate([np.arange(FIRST_RULE), ids]).astype("<u4")
        self.offsets = np.cumsum(self.sizes) - self.sizes

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        sizes = self.sizes[symbols]
        shift = self.offsets[symbols] - (np.cumsum(sizes) - sizes)
        return self.expanded[np.repeat(shift, sizes) + np.arange(sizes.sum())]

    def tokens(self, doc: int, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the block's document number ``doc``, expanding no others."""
        own = self.symbols[self.ends[doc - 1] if doc else 0:self.ends[doc]]
        ends = np.cumsum(self.sizes[own])
        stop = int(ends[-1]) if stop is None else min(stop, int(ends[-1]))
        a, b = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop, side="left") + 1
        before = int(ends[a - 1]) if a else 0
        return self.expand(own[a:b])[start - before:stop - before]


def _write_blocks(path: str):
    def block(shard: int, number: int, doc_ids: list, encoded: list[bytes]) -> pd.DataFrame:
        sizes = np.array([len(e) // 4 for e in encoded], dtype=np.int64)
        last = np.zeros(int(sizes.sum()), dtype=bool)
        last[np.cumsum(sizes) - 1] = True
        symbols, ends, rules = compress(np.frombuffer(b"".join(encoded), dtype="<u4"), last)
        return pd.DataFrame([{
            "shard": shard, "block": number, "doc_ids": doc_ids, "n_tokens": sizes,
            "n_symbols": np.diff(np.flatnonzero(ends), prepend=-1).astype(np.int32),
            "rules": rules.astype("<u2").tobytes(), "rule_tokens": _lengths(rules).astype("<u4").tobytes(),
            "symbols": symbols.astype("<u2").tobytes()}])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        end = np.array([END_ID], dtype="<u4").tobytes()
        shard, number, doc_ids, encoded, held = 0, 0, [], [], 0
        for batch in batches:
            for _, some in batch.groupby(batch["text"].str.len().fillna(0).cumsum() // TOGETHER):
                shard = int(some["shard"].iloc[0])
                texts = encoder(path).encode([t or "" for t in some["text"]])
                for doc_id, named, ids in zip(some["doc_id"], some["named"], texts):
                    doc_ids.append(int(doc_id) if named else None)
                    encoded.append(ids + end)
                    held += len(ids) // 4 + 1
                    if held >= BLOCK_TOKENS:
                        yield block(shard, number, doc_ids, encoded)
                        number, doc_ids, encoded, held = number + 1, [], [], 0
        if encoded:
            yield block(shard, number, doc_ids, encoded)

    return run


def write_shards(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Encode the texts of ``docs`` (doc_id, text) and write them to ``path``.

    ``tokenizer`` is the path of a byte-level BPE file of the tokenizers library with at
    most ``FIRST_RULE`` ids, readable on every executor. Documents ascend by doc_id, null
    ids first; repeated ids follow each other. Null and empty texts are their end id alone.
    """
    (docs.select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.col("doc_id").isNotNull().alias("named"), "text")
     .repartitionByRange("named", "doc_id").sortWithinPartitions("named", "doc_id")
     .withColumn("shard", F.spark_partition_id().cast("long"))
     .mapInPandas(_write_blocks(tokenizer), BLOCKS)
     .write.parquet(path))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the shards: doc_id, start (ids of all documents before it),
    n_tokens and ids_crc32 (of its ids as little-endian uint32)."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    sizes = blocks.select("shard", "block", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda n, x: n + x).alias("n"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)       # one row a shard
    in_shard = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (sizes.groupBy("shard").agg(F.sum("n").alias("n"))
              .select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    offsets = (sizes.withColumn("inner", F.coalesce(F.sum("n").over(in_shard), F.lit(0)))
               .join(firsts, "shard").select("shard", "block", (F.col("before") + F.col("inner")).alias("before")))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                block = Block(row)
                ids = block.expand(block.symbols).tobytes()
                ends = np.cumsum(np.asarray(row["n_tokens"], dtype=np.int64))
                starts = ends - row["n_tokens"]
                yield pd.DataFrame({
                    "shard": row["shard"], "block": row["block"],
                    "doc_id": pd.array([None if x is None or x != x else int(x) for x in row["doc_ids"]], dtype="Int64"),
                    "inner": starts, "n_tokens": row["n_tokens"],
                    "ids_crc32": [crc32(ids[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]})

    return (blocks.mapInPandas(decode, "shard long, block int, doc_id long, inner long, n_tokens long, ids_crc32 long")
            .join(offsets, ["shard", "block"])
            .select("doc_id", (F.col("before") + F.col("inner")).alias("start"), "n_tokens", "ids_crc32"))
