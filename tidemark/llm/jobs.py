"""The operators applied to the tables of a folder.

Each function takes the session and the folder that holds the Parquet tables.
"""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (decontaminate, exact_dedup, hmm, language, line_chunks, mixing, quality,
                          sharding, simhash, token_shards, vector_codes, whitening, word_bpe)
from tidemark.llm.common import id_remainder, join_by, read_documents, written
from tidemark.session import new_work_dir
from tidemark.sources import read_table

NEAR_SHINGLE, NEAR_BITS = 3, 3
SHARDS = 8
MOST_LABELS = 1_000_000        # labels whose sums are sent to every task; more are joined


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document, under the model and under token frequencies."""
    return hmm.score_texts(read_documents(spark, sf_dir), id_remainder("doc_id", 7) == 2)


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of them."""
    docs = read_documents(spark, sf_dir)
    known = language.learn(docs.where(id_remainder("doc_id", 5) != 0).select("doc_id", "text", "lang"))
    return (language.identify(docs, known).withColumn("held_out", id_remainder("doc_id", 5) == 0)
            .select("doc_id", "held_out", "lang_pred", "score", "margin", "rejected"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability that each document is good, learned from four fifths of the labels."""
    docs, labels = read_documents(spark, sf_dir), read_table(spark, sf_dir, "labels")
    model = quality.fit(docs, labels.where(id_remainder("doc_id", 5) != 0))
    return quality.score(docs, model).select(
        "doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    docs = (simhash.fingerprinted(read_documents(spark, sf_dir), NEAR_SHINGLE, ["doc_id"])
            .withColumnRenamed("__code", "code"))
    groups = simhash.group(docs, NEAR_BITS)
    return docs.join(groups, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents are equal but for white space, and which one of them stays."""
    return exact_dedup.find_copies(read_documents(spark, sf_dir))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document enter a mix of sources with given weights."""
    return mixing.mix(read_documents(spark, sf_dir)).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def token_files(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token ids, read the files back and sum up each document."""
    path = new_work_dir(spark, "token-shards")
    token_shards.write_shards(read_documents(spark, sf_dir),
                              tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return token_shards.read_documents(spark, path)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontaminate.find_leaks(read_documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark"))


def byte_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in shards of nearly equal bytes, with their place and a checksum."""
    return sharding.shard(read_documents(spark, sf_dir), SHARDS).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without passages of several lines that occur elsewhere before."""
    return line_chunks.remove_repeated(read_documents(spark, sf_dir))


def word_tokens(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode all documents to word-piece ids, decode them again and sum up both."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return word_bpe.encode_and_decode(read_documents(spark, sf_dir).select("doc_id", "text"), path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's place along the four leading components, one row for each of them."""
    rows, model = whitening.whiten(read_table(spark, sf_dir, "embeddings"))
    shares = [] if model is None else (model.variances / model.total_variance).tolist()
    return (rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"),
                    F.lit(model.count if model else 0).cast("long").alias("n"), "deviation", "whitened",
                    F.get(F.array(*map(F.lit, shares)).cast("array<double>"), "at").alias("explained"),
                    F.lit(model.identity_error if model else None).cast("double").alias("identity_error")))


def embedding_codes(spark: SparkSession, sf_dir: str, most_labels: int = MOST_LABELS) -> DataFrame:
    """Every embedding as four bytes of code, with the error this makes, also added up by label."""
    codes, codebooks = vector_codes.compress(read_table(spark, sf_dir, "embeddings"))
    codes = written(codes, "vector-codes")
    sums = written(codes.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    sums = F.broadcast(sums) if sums.count() <= most_labels else sums
    digest = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return join_by(codes, sums, "label").select("vec_id", "code", "error", "label_error",
                                                F.lit(digest).alias("codebooks_sha256"))
