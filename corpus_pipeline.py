"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept; its result is written
as Parquet in the shared folder and read again, so that a lost executor costs no
more than a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.llm.jobs import packed, read
from rentwise.llm.line_dedup import drop_repeated_lines
from rentwise.llm.ngram_ratio import fit_ratios, judge_quality
from rentwise.llm.phrase_index import find_passages
from rentwise.llm.simhash import keep_one_of_each
from rentwise.llm.storage import stored


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep documents that read like the trusted ones and hold enough words without much repetition."""
    trusted = read(spark, source_dir, "labels").where("quality = 1")
    return judge_quality(docs, fit_ratios(docs, trusted)).where("kept").select("doc.*")


def line_dedup(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut lines that many documents share; ``n_chars`` follows the text."""
    cut = drop_repeated_lines(docs).select("doc.*")
    return cut.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else cut


def near_dedup(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs, words=3, max_bits=3)


def decontamination(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or a whole shorter item."""
    found = find_passages(docs, read(spark, source_dir, "benchmark"))
    return found.where(~F.exists("matches", lambda m: m["exact"])).select("doc.*")


def packing(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 4,096 tokens."""
    return packed(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``source_dir`` and return the packed pieces."""
    docs = read(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name)
    return docs
