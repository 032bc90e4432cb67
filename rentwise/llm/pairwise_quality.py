"""Quality scores learned from pairs of a better and a worse document."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.llm.bytewords import Block, blocks
from rentwise.llm.numbering import number_within
from rentwise.llm.storage import stored
from rentwise.llm.textstats import text_counts
from rentwise.operators.numbering import number_rows

#: Random texts of the other kind that each labelled text is compared with.
PARTNERS = 8
_CLASSES = {
    "upper": range(65, 91),
    "lower": range(97, 123),
    "digit": range(48, 58),
    "stop": b".,;:",
    "mark": b"!?",
    "symbol": b"#*$%&|<>@=_~^/\\{}[]",
    "blank": b" \t\n\r\x0b\x0c",
}
#: Numbers that describe a text: a share for each kind of character and five more.
FEATURES = len(_CLASSES) + 5
_IN_CLASS = {name: np.isin(np.arange(256), list(members)) for name, members in _CLASSES.items()}


def text_features(block: Block) -> np.ndarray:
    """Shares of kinds of characters, of repetition and of length, a row for each text."""
    counts = text_counts(block)
    size = np.diff(block.bounds)
    words = np.maximum(1, counts["n_words"])
    lines = np.maximum(1, block.sums(block.data == 10))
    columns = [
        *(np.sqrt(block.sums(members[block.data]) / size) for members in _IN_CLASS.values()),
        counts["n_repeat_words"] / words,
        counts["n_dup_lines"] / lines,
        np.minimum(20, counts["word_chars"] / words) / 20,
        np.log1p(counts["n_words"]) / 10,
        np.log1p(counts["n_words"] / lines) / 10,
    ]
    return np.stack(columns, axis=1)


@dataclass
class PairwiseRanking:
    """A linear score on standardised features, and the score that splits good from bad."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """The chance (0 to 1) that a text beats one at the threshold."""
        strength = (features - self.mean) / self.scale @ self.weights
        return 1 / (1 + np.exp(-np.clip(strength - self.threshold, -500, 500)))


def _exact_quantile(values: DataFrame, name: str, share: float, number: int) -> float:
    """The value that ``share`` of all ``number`` values lie below, between the two nearest if there is none."""
    place = share * (number - 1)
    first = min(int(place), max(0, number - 2))
    near = number_rows(values, [F.col(name)], "number").where(F.col("number").isin(first + 1, first + 2)).orderBy("number").collect()
    return float(np.interp(place - first, range(len(near)), [row[name] for row in near]))


def fit_ranking(docs: DataFrame, labels: DataFrame, partners: int = PARTNERS) -> PairwiseRanking:
    """Fit a Bradley-Terry model on all labelled documents (``doc_id`` and ``good``, a boolean).

    A good text beats a bad one with chance sigmoid(score difference).  Each labelled text meets
    ``partners`` random ones of the other kind, and the logistic loss on their feature
    differences is minimised.  The threshold is the quantile of all scores at the share of
    bad texts.  If one kind is missing there are no pairs, and every text scores 1 or 0 like the
    kind there is (0.5 without any).

    Labels without a value or a document are left out; a document with both labels is not
    good.  Of rows that share a ``doc_id``, any one is used.
    """

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(t.as_py() for t in batch.column(1)):
                ids = batch.column(0).slice(block.first, block.texts)
                yield pa.RecordBatch.from_arrays([ids, pa.array(list(text_features(block)))], ["id", "features"])

    marked = labels.select(F.col("doc_id").alias("id"), "good").dropna().groupBy("id").agg(F.min("good").alias("good"))
    described = docs.select("doc_id", "text").mapInArrow(featured, "id long, features array<double>")
    # Numbers within each kind, from 0, by which partners are drawn.
    known = stored(number_within(described.join(marked, "id").dropDuplicates(["id"]), ["good"], ["id"], "number"), "labelled-features")
    each = [F.col("features")[i] for i in range(FEATURES)]
    number, good, *moments = known.agg(F.count("*"), F.count_if("good"), *map(F.avg, each), *map(F.stddev_pop, each)).first()
    if not number:
        return PairwiseRanking(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES), 0.0)
    mean, scale = np.array(moments[:FEATURES]), np.array(moments[FEATURES:]) + 1e-3
    if good in (0, number):
        return PairwiseRanking(mean, scale, np.zeros(FEATURES), -np.inf if good else np.inf)
    drawn = F.pmod(F.xxhash64("id", "draw"), F.when(F.col("good"), number - good).otherwise(good)).alias("number")
    own = known.withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(partners)))).select("good", "features", (~F.col("good")).alias("kind"), drawn)
    others = known.select(F.col("good").alias("kind"), "number", F.col("features").alias("other"))
    gaps = [(x - F.col("other")[i]) / float(scale[i]) for i, x in enumerate(each)]
    pairs = own.join(others, ["kind", "number"]).select(array_to_vector(F.array(*gaps)).alias("gaps"), F.col("good").cast("double").alias("wins"))
    model = LogisticRegression(featuresCol="gaps", labelCol="wins", fitIntercept=False, standardization=False, regParam=1e-3).fit(pairs)
    weights = model.coefficients.toArray()
    strength = sum((x - float(m)) * float(w) for x, m, w in zip(each, mean, weights / scale, strict=True))
    return PairwiseRanking(mean, scale, weights, _exact_quantile(known.select(strength.alias("strength")), "strength", 1 - good / number, number))


def score_documents(docs: DataFrame, ranking: PairwiseRanking) -> DataFrame:
    """``doc_id`` and the quality ``score`` (0 to 1) of every whole text, null ones as empty."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(t.as_py() for t in batch.column(1)):
                ids = batch.column(0).slice(block.first, block.texts)
                yield pa.RecordBatch.from_arrays([ids, pa.array(ranking.score(text_features(block)))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double")
