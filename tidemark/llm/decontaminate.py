"""Benchmark decontamination.

A leak is a window of a document, as long as a benchmark item, whose word shingles
agree with the item's. Windows are laid wherever a document has a shingle of an item,
so that both are aligned. Each window gets a SimHash, and an index over blocks of its
bits finds all items of that length within the radius. The candidates' shingles are
then compared exactly, each weighted by how often it occurs.

All of it is DataFrame operations on built-in functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import written

SHINGLE = 5
SIMILARITY = 0.8
# Two word lists at the least similarity differ in 10 of 64 bits on average, with a
# deviation of 3; the radius is four and a half deviations further.
RADIUS = 23
BLOCKS = 8                     # of 8 bits each
NEAR = RADIUS // BLOCKS        # within the radius, some block differs in at most so many bits
MOST_BROADCAST = 1_000_000     # benchmark shingles that are sent to every task; more are joined


def words_of(text: str | Column) -> Column:
    """Lower-case words of letters, marks and digits; punctuation separates them."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))


def shingles(words: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words, in order; empty for fewer words."""
    return F.when(F.size(words) >= size, F.transform(
        F.sequence(F.lit(0), F.size(words) - size),
        lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(size)]))).otherwise(F.array().cast("array<long>"))


def simhash(rows: DataFrame, keys: list[str]) -> DataFrame:
    """SimHash of each group of column ``hash``: keys, code, n.

    One sum counts bit b in its lower and bit b + 32 in its upper half."""
    pairs = [F.sum(F.shiftrightunsigned("hash", b).bitwiseAND(F.lit(0x0000000100000001))).alias(f"b{b}")
             for b in range(32)]
    # Adding this to a count reaches bit 30 if the count is over half of n.
    lift = (F.lit(1 << 30) - F.floor(F.col("n") / 2) - 1) * F.lit(0x0000000100000001)
    bits = [F.shiftleft(F.shiftrightunsigned(F.col(f"b{b}") + lift, 30).bitwiseAND(F.lit(0x0000000100000001)), b)
            for b in range(32)]
    return (rows.groupBy(*keys).agg(F.count("*").alias("n"), *pairs)
            .select(*keys, reduce(Column.bitwiseOR, bits).alias("code"), "n"))


def _block(code: str) -> Column:
    """Block number ``part`` of a fingerprint."""
    return F.expr(f"shiftrightunsigned({code}, part * 8) & 255")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that occur in documents, whole and nearly word for word.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Returns doc_id, item_id,
    similarity (0.8 or more, of the best window) and start (its first word, from 0).
    Items of fewer than five words are one shingle and leak where they occur as they are.
    Texts without words, null or not, neither leak nor match. Items with equal words all
    show up. Rows that agree in doc_id and text count as one document, and a null doc_id
    or item_id stays null.
    """
    items = written(benchmark.select("item_id", words_of("text").alias("words"))
                    .where("size(words) > 0")
                    .withColumn("item", F.xxhash64(F.array_join("words", " ")))
                    .withColumn("n_words", F.size("words"))
                    .withColumn("width", F.least(F.col("n_words"), F.lit(SHINGLE))), "benchmark-words")
    distinct = items.groupBy("item").agg(F.first("words").alias("words"), F.first("n_words").alias("n_words"),
                                         F.first("width").alias("width"))
    widths = sorted(r[0] for r in distinct.select("width").distinct().collect())       # 1 to 5
    if not widths:
        return (docs.crossJoin(benchmark.select("item_id").limit(0)).select("doc_id", "item_id")
                .withColumns({"similarity": F.lit(0.0), "start": F.lit(0)}))

    def by_width(rows: DataFrame, columns: list[str], widths: list[int]) -> DataFrame:
        return reduce(DataFrame.union, [
            rows.where(F.col("width") == k).select(*columns, F.posexplode(shingles(F.col("words"), k)).alias("at", "hash"))
            for k in widths])

    item_shingles = written(by_width(distinct, ["item", "n_words", "width"], widths), "benchmark-shingles")
    few = item_shingles.count() <= MOST_BROADCAST
    wanted = item_shingles.select("hash", "width", "n_words", F.col("at").alias("offset"), "item").distinct()

    key = F.struct("doc_id", F.xxhash64("text").alias("code")).alias("key")
    words = docs.where("text is not null").select(key, words_of("text").alias("words"))
    runs = F.array(*[F.struct(F.lit(k).alias("width"), shingles(F.col("list"), k).alias("hashes")) for k in widths])
    found = (words.select("key", F.explode(F.array("words")).alias("list"))
             .select("key", F.size("list").alias("length"), F.explode(runs).alias("run"))
             .select("key", "length", "run.width", F.posexplode("run.hashes").alias("at", "hash"))
             .join(F.broadcast(wanted) if few else wanted, ["hash", "width"]))
    # The window of the item's size in which the shingle has its place, moved into the text.
    start = F.greatest(F.least(F.col("at") - F.col("offset"), F.col("length") - F.col("n_words")), F.lit(0))
    # A window is only compared with the items whose shingles it was laid for, so the work
    # doesn't grow with all other items of its length.
    places = (found.groupBy("key", "width", "n_words", start.alias("start")).agg(F.collect_set("item").alias("items"))
              .groupBy("key").agg(F.collect_list(F.struct("width", "n_words", "start", "items")).alias("places")))
    windows = written(
        words.join(places.withColumnRenamed("key", "own"), F.col("key") == F.col("own"))
        .select("key", "words", F.explode("places").alias("place"))
        .select("key", "place.*", F.slice("words", F.col("place.start") + 1, F.col("place.n_words")).alias("words"))
        .withColumn("window", F.xxhash64("key", "n_words", "start")), "windows")

    window_shingles = by_width(windows, ["window", "n_words"], widths)
    window_codes = simhash(window_shingles, ["window", "n_words"])
    item_codes = simhash(item_shingles, ["item", "n_words"])
    near = [m for m in range(256) if m.bit_count() <= NEAR]
    parts = F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("part")
    index = (item_codes.select("item", "n_words", F.col("code").alias("item_code"), parts)
             .withColumn("block", F.explode(F.transform(
                 F.array(*[F.lit(m) for m in near]), lambda m: _block("item_code").bitwiseXOR(m.cast("long"))))))
    pairs = (window_codes.join(windows.select("window", F.explode("items").alias("item")), "window")
             .select("window", "item", "code", parts).withColumn("block", _block("code"))
             .join(index, ["item", "part", "block"])
             .where(F.bit_count(F.col("code").bitwiseXOR(F.col("item_code"))) <= RADIUS)
             .select("window", "item").distinct())

    weigh = lambda rows, name: rows.groupBy(name, "hash").agg(F.count("*").alias(f"{name}_times"))
    total = lambda rows, name: rows.groupBy(name).agg(F.count("*").alias(f"{name}_total"))
    shared = (pairs.join(weigh(window_shingles, "window"), "window")
              .join(weigh(item_shingles, "item"), ["item", "hash"])
              .groupBy("window", "item").agg(F.sum(F.least("window_times", "item_times")).alias("both")))
    alike = (shared.join(total(window_shingles, "window"), "window").join(total(item_shingles, "item"), "item")
             .withColumn("similarity", F.col("both") / (F.col("window_total") + F.col("item_total") - F.col("both")))
             .where(F.col("similarity") >= SIMILARITY))
    return (alike.join(windows.select("window", "key", "start"), "window")
            .join(items.select("item", "item_id"), "item")
            .groupBy("key", "item_id")
            .agg(F.max(F.struct("similarity", (-F.col("start")).alias("early"))).alias("best"))
            .select("key.doc_id", "item_id", "best.similarity", (-F.col("best.early")).alias("start")))
