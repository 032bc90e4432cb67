"""Removal of lines that repeat across many documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentwise.llm.storage import stored
from rentwise.llm.text import BLANKS, ascii_lower


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _line_key(line: Column) -> Column:
    """Lines count as equal when they differ only in outer blanks and the case of A-Z."""
    return ascii_lower(F.btrim(line, F.lit(BLANKS)))


def _digest(key: Column) -> Column:
    return F.unhex(F.md5(key))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Drop lines found in ``min_docs`` documents or more, except in the last one.

    A line of at least ``min_chars`` characters (without outer blanks) that occurs
    in that many distinct ``doc_id`` is removed everywhere but in the document with
    the largest ``doc_id``, where every copy stays.  The other lines keep their
    order.  Returns a frame of ``doc`` (the input row with its new ``text``),
    ``n_lines`` before dropping and ``n_dropped``.

    A null text counts as one empty line and stays null.  Rows without a
    ``doc_id`` count as one document, which is never the last.  Rows that share a
    ``doc_id`` are one document.

    Lines are exploded and hashed to 128 bits; only (hash, document) pairs are
    shuffled, and documents per hash are pre-aggregated before their count, so a
    line that every document holds is no burden to one task.
    """
    lines = docs.select("doc_id", F.explode(_lines(F.col("text"))).alias("line"))
    keys = lines.select("doc_id", _line_key(F.col("line")).alias("key"))
    pairs = stored(
        keys.where(F.char_length("key") >= min_chars).select("doc_id", _digest(F.col("key")).alias("digest")).distinct(),
        "line-pairs",
    )
    repeated = stored(
        pairs.groupBy("digest")
        .agg(F.count("*").alias("docs"), F.max("doc_id").alias("last_doc"))
        .where(F.col("docs") >= min_docs)
        .drop("docs"),
        "repeated-lines",
    )
    drops = stored(
        pairs.join(repeated, "digest")
        .where(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
        .groupBy(F.col("doc_id").alias("in_doc"))
        .agg(F.collect_set("digest").alias("digests")),
        "line-drops",
    )
    # Merged at every size: the drop lists grow with the corpus, and a hot document id is split.
    rows = docs.select(F.struct("*").alias("doc")).join(
        drops.hint("merge"), F.col("doc.doc_id").eqNullSafe(F.col("in_doc")), "left"
    )
    split = rows.withColumn("lines", _lines(F.col("doc.text")))
    kept = F.filter("lines", lambda line: ~F.array_contains(F.col("digests"), _digest(_line_key(line))))
    cut = split.withColumn("kept", F.when(F.col("digests").isNull(), F.col("lines")).otherwise(kept))
    text = F.when(F.col("digests").isNull(), F.col("doc.text")).otherwise(F.array_join("kept", "\n"))
    return cut.select(
        F.col("doc").withField("text", text).alias("doc"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
    )
