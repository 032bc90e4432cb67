"""Quality rules: how much likelier a text is in a trusted corpus than in the raw one."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.llm.bytewords import Block, blocks
from rentwise.llm.textstats import COUNTS, text_counts

GRAM_BYTES = 4
BUCKETS = 1 << 16
#: Texts below this mean log-likelihood ratio for each n-gram are rejected.
LEAST_RATIO = -0.5


#: Ratios are summed up in whole steps of this size, so that a sum doesn't depend on what else is in a block.
_STEP = 2.0**-30


def _grams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the n-gram that begins at each byte of the block, and whether it lies in one text.

    The line feed after a text belongs to it.
    """
    codes = block.data.astype(np.uint32)
    grams = codes.copy()
    for shift in range(1, GRAM_BYTES):
        grams[:-shift] += codes[shift:] << np.uint32(8 * shift)
    is_whole = np.ones(len(grams), bool)
    for shift in range(1, GRAM_BYTES):
        is_whole[np.maximum(block.bounds[1:] - shift, 0)] = False
    return (grams * np.uint32(2654435761)) >> np.uint32(16), is_whole


def fit_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log-ratio of each n-gram bucket between trusted documents and all ``docs``.

    ``trusted`` has the ``doc_id`` of trusted documents, which all count.  They are
    merged with the texts at every size, as they grow with the corpus.  Both
    multinomials are smoothed by one count for each bucket; without trusted
    documents every ratio is 0.
    """
    ids = trusted.select(F.col("doc_id").alias("trusted_id")).dropna().distinct()
    rows = docs.select("doc_id", "text").join(ids.hint("merge"), F.col("doc_id") == F.col("trusted_id"), "left")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            chosen = batch.column(1).to_numpy(zero_copy_only=False)
            for block in blocks(t.as_py() for t in batch.column(0)):
                grams, is_whole = _grams(block)
                raw += np.bincount(grams[is_whole], minlength=BUCKETS)
                own = np.repeat(chosen[block.first : block.first + block.texts], np.diff(block.bounds))
                target += np.bincount(grams[is_whole & own], minlength=BUCKETS)
        used = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(raw[used]), pa.array(target[used])], ["bucket", "raw", "target"]
        )

    parts = rows.select("text", F.col("trusted_id").isNotNull()).mapInArrow(counted, "bucket long, raw long, target long")
    counts = np.ones((2, BUCKETS))
    for bucket, raw, target in parts.groupBy("bucket").agg(F.sum("raw"), F.sum("target")).collect():
        counts[:, bucket] += target, raw
    if counts[0].sum() == BUCKETS:
        return np.zeros(BUCKETS)
    target, raw = np.log(counts / counts.sum(axis=1, keepdims=True))
    return target - raw


def judge_quality(docs: DataFrame, ratios: np.ndarray, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Count, score and judge every document.

    Returns ``doc`` (the whole input row), the five counts of ``textstats``,
    ``base_failed`` (fewer than 50 words, or over half of them in repeated
    three-word windows), ``ratio`` (the mean log-ratio of the text's n-grams) and
    ``kept``: neither failed nor below ``least_ratio``.  A text shorter than an n-gram
    has ratio 0.  Null and empty texts have no words and fail.  Each row is judged by
    its own text alone, whatever stands beside it.
    """
    steps = np.round(ratios / _STEP).astype(np.int64)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for block in blocks(t.as_py() for t in batch.column(1)):
                grams, is_whole = _grams(block)
                means = block.sums(steps[grams] * is_whole) * _STEP / np.maximum(1, block.sums(is_whole))
                parts.append([*text_counts(block).values(), means])
            values = [np.concatenate(column) for column in zip(*parts, strict=True)] or [np.zeros(0)] * 6
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, values)], [*names, "ratio"])

    names = ["doc", *COUNTS]
    rows = docs.select(F.struct("*").alias("doc"), "text")
    schema = rows.select("doc").schema
    for name in COUNTS:
        schema = schema.add(name, "long")
    scored = rows.mapInArrow(judged, schema.add("ratio", "double"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return scored.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("ratio") >= least_ratio))
