"""Corpus jobs: each applies one operator to a whole source table.

Every function takes ``(spark, source_dir)`` and returns a frame with a row for
each document, page or piece; texts are reduced to counts and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.llm.alignment import align_tokens, with_link_counts
from rentwise.llm.line_dedup import drop_repeated_lines
from rentwise.llm.lm_scoring import fit_language_model, score_texts
from rentwise.llm.ngram_ratio import fit_ratios, judge_quality
from rentwise.llm.packing import pack, token_pieces
from rentwise.llm.pairwise_quality import fit_ranking, score_documents
from rentwise.llm.phrase_index import find_passages
from rentwise.llm.sharding import shard_records
from rentwise.llm.simhash import near_duplicates
from rentwise.llm.storage import new_path
from rentwise.llm.surrogates import replace_personal_data
from rentwise.llm.textstats import COUNTS
from rentwise.llm.url_rules import judge_urls
from rentwise.llm.warc import read_archives, with_originals, write_archives

SHARDS = 8
CAPACITY = 4096
END_ID = 1
#: Hosts and paths of pages to take or to leave.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
#: Secret of the surrogates; set ``rentwise.surrogates.key`` to a key of your own.
SURROGATE_KEY_CONF = "rentwise.surrogates.key"


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def _fold(folds: int) -> Column:
    """The fold of a document by its id; documents without an id are in fold 0."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def replace_personal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its personal data replaced, and how many entities that were."""
    key = spark.conf.get(SURROGATE_KEY_CONF, "surrogates")
    replaced = replace_personal_data(read(spark, source_dir, "documents"), key)
    return replaced.select("doc.doc_id", "doc.text", "n_replaced")


def rank_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labels of two folds of three."""
    docs = read(spark, source_dir, "documents")
    labels = read(spark, source_dir, "labels").where(_fold(3) != 1).select("doc_id", (F.col("quality") == 1).alias("good"))
    scores = score_documents(docs, fit_ranking(docs, labels))
    return scores.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's shard of eight equal ones, its slot there, and its shard among nine."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law")
    )
    placed = shard_records(rows, [1.0] * SHARDS, order=["text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def judge_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document; labelled good ones are trusted."""
    docs = read(spark, source_dir, "documents")
    trusted = read(spark, source_dir, "labels").where("quality = 1")
    judged = judge_quality(docs.select("doc_id", "text"), fit_ratios(docs, trusted))
    return judged.select("doc.doc_id", *COUNTS, "base_failed", "kept", "ratio")


def pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's token pieces, by their digests, and their places in sequences of 4,096 tokens."""
    pieces = _tokenised(read(spark, source_dir, "documents"))
    narrow = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(narrow, CAPACITY, ["doc_id", "piece"])


def packed(docs: DataFrame) -> DataFrame:
    """The token pieces of ``docs`` with their ``ids`` and their places in sequences of 4,096 tokens."""
    return pack(_tokenised(docs), CAPACITY, ["doc_id", "piece"])


def _tokenised(docs: DataFrame) -> DataFrame:
    """Token pieces by the vocabulary ``word_bpe_49k.json`` of the folder ``TOKENIZER_DIR``."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return token_pieces(docs, file.read(), END_ID, CAPACITY)


def group_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id of its near-duplicate group."""
    groups = near_duplicates(read(spark, source_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to compressed web archives and list the records read back from them."""
    path = new_path(spark, "archives")
    write_archives(with_originals(read(spark, source_dir, "pages")), path, date="2025-06-30T00:00:00Z")
    records = read_archives(spark, path)
    digest = F.coalesce("payload_digest", "digest").alias("payload_digest")
    return records.select("page_id", "payload_bytes", digest, "record_type", "refers_to")


def find_benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document lie in ten-word passages of benchmark items, and of which items."""
    found = find_passages(read(spark, source_dir, "documents").select("doc_id", "text"), read(spark, source_dir, "benchmark"))
    return passage_counts(found)


def passage_counts(found: DataFrame) -> DataFrame:
    """Count the words and items of the exact matches of ``find_passages``; items without an id hit, but aren't named."""
    exact = F.filter("matches", lambda m: m["exact"])
    spans = F.transform("exact", lambda m: F.sequence(m["doc_at"], m["doc_at"] + m["length"] - 1))
    items = F.array_compact(F.array_distinct(F.transform("exact", lambda m: m["item_id"].cast("string"))))
    counted = found.withColumn("exact", exact).select(
        "doc.doc_id",
        "n_words",
        F.size(F.array_distinct(F.flatten(spans))).cast("long").alias("n_hit"),
        F.array_sort(items).alias("items"),
    )
    return counted.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def dedup_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many lines of every document repeat across the corpus, and the digest of the rest."""
    kept = drop_repeated_lines(read(spark, source_dir, "documents").select("doc_id", "text"))
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    return kept.select("doc.doc_id", "n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256"))


def score_language(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log10 probabilities of every document under a model trained on six folds of seven."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    model = fit_language_model(docs.where(_fold(7) != 2))
    return score_texts(docs, model).select(
        "doc_id",
        (_fold(7) == 2).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens_seen).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def judge_page_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's address is allowed, and by which of ``URL_RULES``; others are allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = judge_urls(read(spark, source_dir, "pages").select("page_id", "url"), rules)
    return judged.select("page.page_id", "host", "path", "rule", "verdict")


def align_tokenizers(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two vocabularies of ``TOKENIZER_DIR`` line up in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as tokenizer, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as model:
        aligned = align_tokens(read(spark, source_dir, "documents"), tokenizer.read(), model.read())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    counted = with_link_counts(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "pairs", "uses"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
