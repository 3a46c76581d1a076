"""Language identification by compression.

Each language has a dictionary of sample text. A text is compressed once with every
dictionary; the language whose dictionary makes it smallest wins. When the best two
sizes are nearly equal, the result is marked as rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")


@dataclass(frozen=True)
class Settings:
    excerpts: int = 400          # labelled texts per language behind a dictionary
    excerpt_chars: int = 300     # taken from each, at a place that depends on its id
    block_bytes: int = 4096      # texts are compressed in blocks, so that all of a long one counts
    short_bytes: int = 2000      # shorter texts are compressed thrice over, since a few words
                                 # alone would be stored as they are, at the same size everywhere
    least_margin: float = 0.004  # share of the size by which the best must beat the next
    certainty: float = 0.25      # weight of one saved byte in the score


def letters_of(text: str | None) -> bytes:
    """Lower-case letters with single spaces between words; empty when there are none."""
    if not text:
        return b""
    cleaned = NOT_LETTERS.sub(" ", text.lower()).strip()
    if not any(map(str.isalpha, cleaned)):
        return b""
    return cleaned.encode("utf-8", "replace")


def learn(labelled: DataFrame, settings: Settings = Settings()) -> dict[str, bytes]:
    """A dictionary for each value of ``lang``, from a bounded sample of the rows.

    ``labelled`` has doc_id, text and lang. The sample holds up to ``excerpts`` texts a
    language, chosen by a hash of the id."""
    rows = labelled.where("lang is not null and length(text) > 0")
    sizes = rows.groupBy("lang").agg(F.count("*").alias("texts"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    room = F.greatest(F.length("text") - settings.excerpt_chars, F.lit(0)) + 1
    at = (F.pmod(F.xxhash64("doc_id", F.lit(1)), room) + 1).cast("int")
    sample = (rows.join(F.broadcast(sizes), "lang")      # one row a language
              .where(draw < F.lit(1.5 * settings.excerpts) / F.col("texts"))
              .select("lang", draw.alias("draw"),
                      F.substring("text", at, F.lit(settings.excerpt_chars)).alias("excerpt")))
    found: dict[str, list[bytes]] = {}
    for r in sample.orderBy("lang", "draw", "excerpt").toLocalIterator():
        own = found.setdefault(r["lang"], [])
        if len(own) < settings.excerpts and (piece := letters_of(r["excerpt"])):
            own.append(piece)
    return {lang: b" ".join(pieces) for lang, pieces in found.items() if pieces}


def predictor(dictionaries: dict[str, bytes], settings: Settings = Settings()):
    """A function of a text column: struct of lang_pred, score and margin."""
    languages = sorted(dictionaries)

    def tools() -> list[zstandard.ZstdCompressor]:
        found = []
        for lang in languages:
            known = zstandard.ZstdCompressionDict(dictionaries[lang],
                                                  dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            how = zstandard.ZstdCompressionParameters(
                strategy=zstandard.STRATEGY_GREEDY, min_match=4, search_log=4, hash_log=17,
                chain_log=17, window_log=18, target_length=32, write_content_size=False)
            known.precompute_compress(compression_params=how)
            found.append(zstandard.ZstdCompressor(dict_data=known, compression_params=how))
        return found

    def predict(text: str | None, compressors) -> tuple[str, float, float]:
        letters = letters_of(text)
        if not letters or not compressors:
            return UNKNOWN, 0.0, 0.0
        if len(letters) < settings.short_bytes:
            letters = b" ".join([letters] * 3)
        step = settings.block_bytes
        blocks = [letters[i:i + step] for i in range(0, len(letters), step)]
        sizes = np.array([sum(len(c.compress(b)) for b in blocks) for c in compressors])
        order = np.argsort(sizes, kind="stable")
        first = sizes[order[0]]
        return (languages[order[0]], float(1 / np.exp((first - sizes) * settings.certainty).sum()),
                float((sizes[order[1]] - first) / first) if len(sizes) > 1 else 1.0)

    @F.pandas_udf("lang_pred string, score double, margin double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = tools()
        for texts in batches:
            yield pd.DataFrame([predict(t, compressors) for t in texts],
                               columns=["lang_pred", "score", "margin"])

    return run


def identify(docs: DataFrame, dictionaries: dict[str, bytes],
             settings: Settings = Settings()) -> DataFrame:
    """Predict the language of every text of ``docs`` (doc_id, text).

    Returns doc_id, lang_pred, score (0 to 1), margin (relative size difference to the
    next language) and rejected (margin too narrow, or no letters). A text that is null
    or has no letter is ``und`` with score 0. Ties go to the first language by name.
    Without any dictionary every text is ``und``.
    """
    return (docs.select("doc_id", predictor(dictionaries, settings)("text").alias("found"))
            .select("doc_id", "found.*")
            .withColumn("rejected", F.col("margin") < settings.least_margin))


def keep_identified(docs: DataFrame, dictionaries: dict[str, bytes],
                    settings: Settings = Settings()) -> DataFrame:
    """The rows of ``docs`` whose language is clear, with their own columns."""
    return (docs.withColumn("__found", predictor(dictionaries, settings)("text"))
            .where(F.col("__found.margin") >= settings.least_margin).drop("__found"))
