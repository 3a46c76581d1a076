"""Byte-pair encoding and decoding with a segment tree over the ranks of neighbouring pairs.

A word starts as its characters. Each leaf of its tree holds the rank of the pair that
starts there, and each inner node the lowest rank below it. So the root tells whether
anything can be merged, and the way down to it, left first, ends at the leftmost pair of
the lowest rank. A merge changes three leaves and the nodes above them. Many words are
merged at once, one merge in each of them at a time, with their trees as the rows of a
numpy table.

The tokenizer's file supplies vocabulary, merges, special tokens, normalisation and the
borders between words. It must drop white space and never join across it: then a text is
the sequence of its parts between white space, and each distinct part is encoded once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.common import with_columns

NO_PAIR = np.int32(2**31 - 1)      # the rank of two symbols that never merge
CACHED = 600_000                   # encoded parts that a worker process remembers
AT_ONCE = 1_000_000                # leaves of the trees that are merged together
TEXT_AT_ONCE = 4_000_000           # characters that are split into parts together

# Latin letters with punctuation behind them. The tokenizer splits such a part just there.
PLAIN = re.compile("([a-zß-öø-ɏ]*)([.,;:!?]*)").fullmatch
# White space beyond the six characters at which texts are split into parts.
RARE_SPACE = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")

_loaded: dict[str, "WordBpe"] = {}          # one for each tokenizer file and worker process


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte: its own if that can be seen, else one from 256 on."""
    seen = {*range(33, 127), *range(161, 173), *range(174, 256)}
    unseen = [b for b in range(256) if b not in seen]
    return {b: chr(b) for b in seen} | {b: chr(256 + i) for i, b in enumerate(unseen)}


def merged(symbols: np.ndarray, sizes: np.ndarray, pairs: np.ndarray, ranks: np.ndarray,
           results: np.ndarray) -> np.ndarray:
    """Merge each row of ``symbols`` (words by leaves, of which ``sizes`` are used) to the end.

    ``pairs`` holds the mergeable pairs in ascending order, each as left << 32 | right,
    ``ranks`` their ranks and ``results`` the symbol that a rank makes. The number of
    leaves is a power of two. Returns the table with -1 wherever no symbol is left."""
    words, leaves = symbols.shape
    symbols = symbols.copy()

    def rank(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(pairs, wanted), len(pairs) - 1)
        return np.where(pairs[at] == wanted, ranks[at], NO_PAIR)

    places = np.arange(leaves, dtype=np.int32)
    symbols[places >= sizes[:, None]] = -1
    tree = np.full((words, 2 * leaves), NO_PAIR, dtype=np.int32)
    if leaves > 1:
        inside = places[1:] < sizes[:, None]
        tree[:, leaves:-1][inside] = rank(symbols[:, :-1][inside], symbols[:, 1:][inside])
    low = leaves
    while low > 1:
        tree[:, low // 2:low] = np.minimum(tree[:, low:2 * low:2], tree[:, low + 1:2 * low:2])
        low //= 2
    after = np.tile(places + 1, (words, 1))            # the next symbol that is left, and the one before
    before = np.tile(places - 1, (words, 1))

    rows = np.flatnonzero(tree[:, 1] != NO_PAIR)
    while len(rows):
        best, node = tree[rows, 1], np.ones(len(rows), dtype=np.int64)
        while node[0] < leaves:
            node *= 2
            node += tree[rows, node] != best
        at = node - leaves
        gone = after[rows, at]
        then, prior = after[rows, gone], before[rows, at]
        symbols[rows, at] = results[best]
        symbols[rows, gone] = -1
        after[rows, at] = then
        follows, precedes = then < sizes[rows], prior >= 0
        then, prior = np.where(follows, then, gone), np.where(precedes, prior, gone)
        before[rows[follows], then[follows]] = at[follows]
        changed = np.stack([gone, at, prior], axis=1)
        new = np.stack([np.full(len(rows), NO_PAIR),
                        np.where(follows, rank(symbols[rows, at], symbols[rows, then]), NO_PAIR),
                        np.where(precedes, rank(symbols[rows, prior], symbols[rows, at]), NO_PAIR)], axis=1)
        changed += leaves
        tree[rows[:, None], changed] = new
        while changed[0, 0] > 1:
            changed >>= 1
            tree[rows[:, None], changed] = np.minimum(tree[rows[:, None], 2 * changed],
                                                      tree[rows[:, None], 2 * changed + 1])
        rows = rows[tree[rows, 1] != NO_PAIR]
    return symbols


class WordBpe:
    """Encodes texts to ids, and ids to texts, as the tokenizer of a file does."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        model, special = parts["model"], parts["added_tokens"]
        plain = Tokenizer.from_file(path)
        self.normalizer, self.splitter, self.decoder = plain.normalizer, plain.pre_tokenizer, plain.decoder
        if (model["type"] != "BPE" or self.splitter is None or parts["post_processor"]
                or any(model.get(k) for k in ("unk_token", "continuing_subword_prefix", "byte_fallback", "ignore_merges"))
                or any(t[k] for t in special for k in ("single_word", "lstrip", "rstrip", "normalized"))
                or self.pieces("a \n bé,;") != ["a", "bÃ©", ",;"]):
            raise ValueError(f"{path} is not a byte-pair tokenizer of words that drops white space")
        vocab, end = model["vocab"], model.get("end_of_word_suffix") or ""
        letters = byte_letters()
        self.byte_of = {ord(letter): byte for byte, letter in letters.items()}
        # The ids of a byte within a word and at its end.
        self.inside = np.array([vocab[letters[b]] for b in range(256)], dtype=np.int32)
        self.at_end = np.array([vocab[letters[b] + end] for b in range(256)], dtype=np.int32)
        rules = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            rules[vocab[left] << 32 | vocab[right]] = (rank, vocab[left + right])
        self.pairs = np.array(sorted(rules), dtype=np.int64)
        self.ranks = np.array([rules[p][0] for p in self.pairs.tolist()], dtype=np.int32)
        self.results = np.zeros(len(model["merges"]), dtype=np.int32)
        for rank, made in rules.values():
            self.results[rank] = made
        self.special = {t["content"]: t["id"] for t in special}
        names = sorted(self.special, key=len, reverse=True)             # of several at one place the longest
        self.names = re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None
        self.token = {i: t for t, i in (vocab | self.special).items()}
        self.known: dict[bytes, bytes] = {}         # ids as 32-bit integers

    def normal(self, text: str) -> str:
        return self.normalizer.normalize_str(text) if self.normalizer else text

    def pieces(self, text: str) -> list[str]:
        """The words of a text, a letter for each byte."""
        return [word for word, _ in self.splitter.pre_tokenize_str(self.normal(text))]

    def in_bytes(self, words: list[str]) -> list[bytes]:
        return [word.translate(self.byte_of).encode("latin-1") for word in words]

    def words_of(self, parts: list[str]) -> list[list[bytes]]:
        """The words of each part between white space."""
        together = " ".join(parts)
        normal = self.normal(together).split(" ")
        if RARE_SPACE.search(together) or len(normal) != len(parts):
            return [self.in_bytes(self.pieces(part)) for part in parts]
        out = []
        for part in normal:
            if part.isalpha() and part.isascii():
                out.append([part.encode()])
            elif plain := PLAIN(part):
                out.append([word.encode() for word in plain.groups() if word])
            else:
                out.append(self.in_bytes([word for word, _ in self.splitter.pre_tokenize_str(part)]))
        return out

    def merge_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """The ids of each word, as 32-bit integers."""
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        out = {}
        leaves_of = 1 << np.ceil(np.log2(sizes)).astype(np.int64)
        for leaves in np.unique(leaves_of).tolist():
            alike = np.flatnonzero(leaves_of == leaves)
            step = max(1, AT_ONCE // leaves)
            for rows in (alike[i:i + step] for i in range(0, len(alike), step)):
                table = np.full((len(rows), leaves), -1, dtype=np.int32)
                spelled = np.frombuffer(b"".join([words[r] for r in rows.tolist()]), dtype=np.uint8)
                symbols, last = self.inside[spelled], np.cumsum(sizes[rows]) - 1
                symbols[last] = self.at_end[spelled[last]]
                table[np.arange(leaves) < sizes[rows, None]] = symbols
                table = merged(table, sizes[rows], self.pairs, self.ranks, self.results)
                left = table >= 0
                ids, start = table[left].tobytes(), 0
                for row, end in zip(rows.tolist(), (4 * np.cumsum(left.sum(axis=1))).tolist()):
                    out[words[row]] = ids[start:end]
                    start = end
        return out

    def learn(self, parts: set[bytes]) -> None:
        """Encode the parts between white space that are not known yet."""
        if len(self.known) > CACHED:
            self.known = {}
        new = list(parts.difference(self.known))
        words = list(chain.from_iterable(self.words_of([p.decode() for p in new[i:i + 200]])
                                         for i in range(0, len(new), 200)))
        ids = self.merge_words(list(set(chain.from_iterable(words))))
        self.known.update((part, b"".join(map(ids.__getitem__, own))) for part, own in zip(new, words))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; names of special tokens in a text become their ids."""
        out, start, size = [], 0, 0
        for i, text in enumerate(texts, 1):
            size += len(text)
            if size >= TEXT_AT_ONCE or i == len(texts):
                out += self._encode(texts[start:i])
                start, size = i, 0
        return out

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        # Every second segment is the name of a special token.
        segments = [self.names.split(t) if self.names else [t] for t in texts]
        split = [[s.encode().split() for s in own[::2]] for own in segments]
        self.learn(set().union(*chain.from_iterable(split)))
        out = []
        for own, parts in zip(segments, split):
            ids = [b"".join(map(self.known.__getitem__, parts[0]))]
            for name, more in zip(own[1::2], parts[1:]):
                ids += [np.int32(self.special[name]).tobytes(), *map(self.known.__getitem__, more)]
            out.append(np.frombuffer(b"".join(ids), dtype=np.int32))
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, special tokens included."""
        tokens = [self.token[i] for i in ids]
        return self.decoder.decode(tokens) if self.decoder else " ".join(tokens)


def tokenizer(path: str) -> WordBpe:
    if path not in _loaded:
        _loaded[path] = WordBpe(path)
    return _loaded[path]


def _ids(batch: pa.RecordBatch, text: str, path: str) -> tuple[list[np.ndarray], pa.Array]:
    encoded = tokenizer(path).encode([t or "" for t in batch[text].to_pylist()])
    ends = np.cumsum([0, *map(len, encoded)])
    flat = np.concatenate([np.zeros(0, dtype=np.int32), *encoded])
    return encoded, pa.ListArray.from_arrays(pa.array(ends, type=pa.int32()), pa.array(flat))


def _texts(lists: Iterable[list[int] | None], path: str) -> pa.Array:
    return pa.array([tokenizer(path).decode(own or []) for own in lists], type=pa.string())


def encode(docs: DataFrame, path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each text in a column ``ids``.

    ``path`` names the tokenizer's file, which every executor must have. A null or empty
    text has no ids. Texts of any length are encoded whole, repeated rows stay, an empty
    table gives an empty one, and a column that is named like ``ids`` is replaced."""
    return with_columns(docs, {ids: "array<int>"}, lambda batch: [_ids(batch, text, path)[1]])


def decode(encoded: DataFrame, path: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its token ids in a column ``text``; null ids give an empty text."""
    return with_columns(encoded, {text: "string"}, lambda batch: [_texts(batch[ids].to_pylist(), path)])


def encode_and_decode(docs: DataFrame, path: str, text: str = "text", ids: str = "ids",
                      decoded: str = "decoded") -> DataFrame:
    """Both of the above in one pass, which needs half as many Python workers."""

    def make(batch: pa.RecordBatch) -> list[pa.Array]:
        encoded, lists = _ids(batch, text, path)
        return [lists, _texts(map(np.ndarray.tolist, encoded), path)]

    return with_columns(docs, {ids: "array<int>", decoded: "string"}, make)
