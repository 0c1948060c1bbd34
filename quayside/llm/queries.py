"""Corpus jobs over a folder of tables: ``job(spark, base)`` reads them and gives its report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import exact_duplicates as exact
from quayside.llm import near_duplicates as near
from quayside.llm import (decontamination, language, lexical_search, packing, repeated_passages, sharding,
                          token_alignment, token_files, toxicity, url_rules, vector_search)
from quayside.llm.staging import staged
from quayside.session import shared_dir
from quayside.sources.tables import read_table

#: Rules of the crawl: action, host, start of the path.
CRAWL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
SHARDS = 40


def _fold(doc_id: Column, folds: int) -> Column:
    return F.crc32(doc_id.cast("string")) % folds


def shard_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents over 40 shards of near-equal bytes, with each one's place in its shard."""
    text = F.col("text")
    rows = read_table(spark, base, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
        F.coalesce(F.crc32(text), F.lit(0)).cast("long").alias("text_crc32"),
        sharding.slot_of(F.col("doc_id")).alias("slot"))
    rows = staged(rows, "documents-by-slot")
    maps = shared_dir(spark, "slot-maps")
    sharding.store_map(sharding.assign_slots(sharding.slot_sizes(rows), SHARDS), maps, version=1)
    placed = sharding.place_records(rows, sharding.load_map(spark, maps, version=1), ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
                         F.col("slot").alias("virtual_slot"), F.lit(1).alias("map_version"))


def pack_corpus(spark: SparkSession, base: str) -> DataFrame:
    """Training sequences of 4096 tokens: where each piece of each document goes."""
    return packing.pack_documents(read_table(spark, base, "documents"))


def score_toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, by a grammar learned on four fifths of the labelled ones."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    labels = read_table(spark, base, "labels").where(_fold(F.col("doc_id"), 5) != 0).select("doc_id", "toxic")
    scored = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs.join(labels, "doc_id")))
    return scored.select("doc_id", (_fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def find_exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """For every document, the one that stays of those with the same text."""
    return exact.exact_duplicates(read_table(spark, base, "documents"))


def write_and_read_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Encode all documents into token files and report what a reader finds in them."""
    folder = token_files.token_folder(spark)
    shards = token_files.write_token_files(read_table(spark, base, "documents"), folder)
    return token_files.read_token_files(shards, folder).withColumnRenamed("key", "doc_id")


def identify_document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, by a model learned on three quarters of them."""
    docs = read_table(spark, base, "documents")
    learned = language.learn_languages(docs.where(_fold(F.col("doc_id"), 4) != 2))
    found = language.identify_language(docs, learned)
    return found.select("doc_id", (_fold(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score")


def judge_page_urls(spark: SparkSession, base: str) -> DataFrame:
    """Whether the crawl rules allow each page."""
    rules = spark.sql("SELECT * FROM VALUES " + ", ".join(map(str, CRAWL_RULES)) + " AS t(action, host, path)")
    pages = read_table(spark, base, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def find_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The class of near copies of every document."""
    return near.near_duplicates(read_table(spark, base, "documents"))


def find_benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold benchmark items, word for word or with other numbers and names."""
    return decontamination.benchmark_leaks(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def find_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without the passages that occur earlier in the corpus."""
    cut = repeated_passages.repeated_passages(read_table(spark, base, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_text", 256).alias("kept_sha256"))


def rank_documents_for_items(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return lexical_search.search_documents(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def search_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return vector_search.nearest_vectors(read_table(spark, base, "embeddings"), F.col("vec_id") % 20 == 0)


def align_document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """How two tokenizers' ids of every document correspond, and how usual the links are."""
    aligned = token_alignment.align_tokens(read_table(spark, base, "documents"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    kept = staged(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned-tokens")
    return token_alignment.weigh_links(kept).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
