"""Benchmark items inside documents, by MinHash containment search.

Items are short and documents long, so the search asks for containment, the share of an
item's word shingles that a document holds, not for resemblance. Each item is represented
by its smallest shingle hashes. Items are partitioned by size, and a partition takes so
many hashes that a document which holds ``CONTAINMENT`` of an item must hold one of them:
the search loses nothing. A document is a candidate for the items whose hashes occur among
its shingles; candidates are then verified by comparing the shingles themselves. The one
shingle of an item shorter than that is all its words.

Documents are never shuffled for the search: the item hashes are a small table that Spark
broadcasts when its written size allows it, and joins by shuffle otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewash.llm.tables import kept, read_table

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: Scripts written without spaces, where each character counts as a word: Thai and Lao, Burmese, Khmer, Kana, Han.
UNSPACED = r"([\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}])"


def _word_list(text_col: str) -> Column:
    """Runs of letters and digits in lower case, or single characters of ``UNSPACED``; a text without any is one empty word."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Texts in plain ASCII, one byte a character, hold none of these scripts.
    spaced = F.when(F.octet_length(text) > F.length(text), F.regexp_replace(text, UNSPACED, " $1 ")).otherwise(text)
    return F.split(F.trim(F.regexp_replace(F.lower(spaced), r"[^\p{L}\p{N}]+", " ")), " ")


def _words(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return df.select(F.col(id_col).alias("id"), _word_list(text_col).alias("words"))


def _shingles(words: Column, make, sizes: list[int]) -> Column:
    """One value of ``make`` for each run of as many words as one of ``sizes`` says."""

    def runs(size: int) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - size)
        return F.when(F.size(words) >= size, F.transform(starts, lambda i: make(*[F.get(words, i + k) for k in range(size)])))

    return runs(sizes[0]) if len(sizes) == 1 else F.flatten(F.array_compact(F.array(*map(runs, sizes))))


def _joined(*words: Column) -> Column:
    return F.concat_ws(" ", *words)


def signatures(items: DataFrame) -> DataFrame:
    """(item, hash): the smallest hashes of each item. ``items``: (item, hash, shingles), distinct hashes.

    A partition holds the items of 2^k to 2^(k+1) - 1 shingles and serves its largest size."""
    largest = F.pow(F.lit(2.0), F.floor(F.log2(F.col("shingles"))) + 1) - 1
    may_miss = F.floor(largest * (1 - CONTAINMENT) + 1e-9)
    ranked = items.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy("hash")))
    return ranked.where(F.col("rank") <= may_miss + 1).select("item", "hash")


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(id, item, shared, shingles, containment) for each document that holds an item.

    ``shared`` counts the item's distinct shingles found in the document, ``shingles`` all of them.
    Items of under five words match where all their words stand in a row. Null and empty texts never
    match; rows that share an id count as one text; rows without an id are left out."""
    words = _words(docs.where(F.col(id_col).isNotNull()), id_col, text_col)
    items = _words(benchmark.where(F.col(item_col).isNotNull()), item_col, item_text_col)
    items = items.where(F.get("words", F.lit(0)) != "").withColumn("size", F.least(F.size("words"), F.lit(SHINGLE_WORDS)))
    sizes = sorted(r["size"] for r in items.select("size").distinct().collect()) or [SHINGLE_WORDS]
    of_item = F.when(F.col("size") < SHINGLE_WORDS, F.array(F.concat_ws(" ", "words"))).otherwise(_shingles(F.col("words"), _joined, [SHINGLE_WORDS]))
    items = items.select(F.col("id").alias("item"), F.explode(of_item).alias("shingle")).distinct()
    items = kept(items.withColumn("shingles", F.count("*").over(Window.partitionBy("item"))), "item-shingles")
    # Places past the end of a short shingle are null, which leaves the hash as it is.
    hashed = items.select("item", "shingles", F.xxhash64(*[F.get(F.split("shingle", " "), F.lit(k)) for k in range(SHINGLE_WORDS)]).alias("hash"))
    probes = kept(signatures(hashed), "item-signatures")
    found = words.select("id", F.explode(_shingles(F.col("words"), F.xxhash64, sizes)).alias("hash")).join(probes, "hash")
    candidates = kept(found.select("id", "item").distinct(), "contamination-candidates")
    texts = words.join(candidates.select("id").distinct(), "id", "left_semi")
    held = texts.select("id", F.explode(_shingles(F.col("words"), _joined, sizes)).alias("shingle")).join(items, "shingle").join(candidates, ["id", "item"])
    shared = held.distinct().groupBy("id", "item", "shingles").agg(F.count("*").alias("shared"))
    verified = shared.withColumn("containment", F.col("shared") / F.col("shingles")).where(F.col("containment") >= CONTAINMENT)
    return verified.select(F.col("id").alias(id_col), F.col("item").alias("item_id"), "shared", "shingles", "containment")


def without_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that hold a benchmark item; columns unchanged.

    Items of under five words remove nothing: a clean text may hold "yes" or "in the morning"."""
    long_items = benchmark.where(F.size(_word_list("text")) >= SHINGLE_WORDS)
    hit = kept(find_contamination(docs, long_items, id_col, text_col).select(id_col).distinct(), "contaminated")
    return docs.join(hit, id_col, "left_anti").select(docs.columns)


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document that holds a benchmark item, with the item and the share of it that was found."""
    return find_contamination(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
