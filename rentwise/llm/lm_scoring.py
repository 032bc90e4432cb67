"""Corpus-scale scoring of texts with a log-bilinear language model.

Every word that occurs often enough to learn from has vectors of its own, so the
network's vocabulary grows with the corpus.  All other tokens share 64 entries by
their last two bytes.  Within such an entry a token's chance follows its count in the
corpus, with one count more for every type and one for all unseen ones, so that the
token probabilities sum to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.llm.bilinear import LogBilinearModel, Trainer, contexts
from rentwise.llm.bytewords import Block, blocks
from rentwise.llm.frequent import least_frequent
from rentwise.llm.storage import stored

#: Occurrences from which on a word has its own vectors.
LEAST_OWN = 100
#: Classes of the network's words; beyond its square, their number grows with the root of the vocabulary.
CLASSES = 192
ENDINGS = 64
#: Token counts that every task holds in memory; rarer tokens are looked up by a join.
MOST_FREQUENT = 500_000
#: Documents of the first, common training pass; all documents follow.
FIRST_DOCS = 4_000
#: Tokens that a training task takes at least, once every core has one.
TASK_TOKENS = 50_000_000
_END = 1


@dataclass
class Vocabulary:
    """The frequent tokens' hashes (ascending), counts and entries in the network, and each shared entry's total.

    All tokens with ``least`` counts or more are frequent.  The first ``own`` entries
    are single tokens, the end first; ``first`` has the start of each class of entries.
    """

    tokens: np.ndarray
    counts: np.ndarray
    entries: np.ndarray
    shared_totals: np.ndarray
    least: float
    own: int
    first: np.ndarray

    def entry_counts(self) -> np.ndarray:
        """Each entry's occurrences in the corpus, smoothed."""
        own, mine = np.ones(self.own), self.entries < self.own
        own[self.entries[mine]] += self.counts[mine]
        return np.concatenate([own, self.shared_totals])


@dataclass
class LanguageModel:
    """A fitted model: the ``counts`` table (``token``, ``seen``) and what the tasks hold in memory."""

    counts: DataFrame
    tokens_seen: int
    types: int
    vocabulary: Vocabulary
    network: LogBilinearModel


@dataclass
class _Tokens:
    """A block's tokens in order, an end after each text."""

    hashes: np.ndarray
    endings: np.ndarray
    doc: np.ndarray
    begins: np.ndarray


def _tokens(block: Block) -> _Tokens:
    words = len(block.starts)
    per_text = np.bincount(block.doc, minlength=block.texts) + 1
    after = np.cumsum(per_text)
    hashes = np.full(words + block.texts, _END, np.int64)
    endings = np.zeros(words + block.texts, np.int64)
    place = np.arange(words) + block.doc
    hashes[place] = block.words().view(np.int64)
    before_last = np.where(block.ends - block.starts > 1, block.data[block.ends - 2], 0)
    endings[place] = (block.data[block.ends - 1] * np.int64(31) + before_last * np.int64(7)) % ENDINGS
    return _Tokens(hashes, endings, np.repeat(np.arange(block.texts), per_text), np.repeat(after - per_text, per_text))


def _look_up(vocabulary: Vocabulary, tokens: _Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether each token is frequent, its count if so, and its entry."""
    at = np.minimum(np.searchsorted(vocabulary.tokens, tokens.hashes), len(vocabulary.tokens) - 1)
    frequent = vocabulary.tokens[at] == tokens.hashes
    entries = np.where(frequent, vocabulary.entries[at], vocabulary.own + tokens.endings)
    return frequent, np.where(frequent, vocabulary.counts[at], 0), entries


def _count_tokens(texts: DataFrame) -> DataFrame:
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks((t.as_py() for t in batch.column(0)), lower=True):
                tokens = _tokens(block)
                found, first, seen = np.unique(tokens.hashes, return_index=True, return_counts=True)
                columns = [pa.array(found), pa.array(tokens.endings[first]), pa.array(seen)]
                yield pa.RecordBatch.from_arrays(columns, ["token", "ending", "seen"])

    parts = texts.mapInArrow(counted, "token long, ending long, seen long")
    return stored(parts.groupBy("token").agg(F.min("ending").alias("ending"), F.sum("seen").alias("seen")), "token-counts")


def _vocabulary(counts: DataFrame, most_frequent: int, least_own: int) -> Vocabulary:
    """The tokens that at most ``most_frequent`` reach by their counts, and the end."""
    least = least_frequent(counts, "seen", most_frequent)
    kept = counts.where((F.col("seen") >= F.lit(least)) | (F.col("token") == _END)).toPandas().sort_values("token")
    tokens, endings, seen = (kept[name].to_numpy(np.int64) for name in ("token", "ending", "seen"))
    if not len(tokens):
        tokens, endings, seen = np.array([_END]), np.zeros(1, np.int64), np.zeros(1, np.int64)
    order = np.lexsort((tokens, -seen, tokens != _END))
    own = order[(seen[order] >= least_own) | (tokens[order] == _END)]
    entries = endings + len(own)
    entries[own] = np.arange(len(own))
    totals = np.ones(ENDINGS)
    for ending, total in counts.groupBy("ending").agg(F.sum(F.col("seen") + 1)).collect():
        totals[ending] += total
    np.subtract.at(totals, endings[own], np.where(seen[own] > 0, seen[own] + 1, 0))
    return Vocabulary(tokens, seen, entries, totals, least, len(own), _class_starts(seen[own]))


def _class_starts(seen: np.ndarray) -> np.ndarray:
    """Cut words, most frequent first, into classes of even sums of the roots of their counts.

    Frequent words so are nearly alone in their class.  The end and every shared entry are classes of their own.
    """
    classes = max(CLASSES, int(np.sqrt(len(seen))))
    reached = np.cumsum(np.sqrt(seen[1:]))
    part = np.floor((classes - 1) * reached / reached[-1]) if len(reached) else reached
    starts = 1 + np.flatnonzero(np.diff(part, prepend=-1))
    return np.concatenate([[0], starts, len(seen) + np.arange(ENDINGS + 1)])


def _train(texts: DataFrame, start: LogBilinearModel, vocabulary: Vocabulary, rates: list[float]) -> LogBilinearModel:
    """Each task trains on its own texts from the same start; each vector is averaged by its uses.

    A task returns only the vectors that its texts use, and Spark adds them up, so
    the driver gets one model however many tasks there are.
    """

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(start, rates[0])
        for batch in batches:
            for trainer.rate in rates:
                for block in blocks((t.as_py() for t in batch.column(0)), lower=True):
                    tokens = _tokens(block)
                    entries = _look_up(vocabulary, tokens)[2]
                    trainer.train(entries, contexts(entries, tokens.begins))
        used = np.flatnonzero(trainer.uses)
        numbers = np.column_stack([trainer.model.values[used], trainer.model.spread[used]])
        for at in range(0, len(used), 10_000):
            rows = used[at : at + 10_000]
            vectors = pa.FixedSizeListArray.from_arrays(pa.array(numbers[at : at + 10_000].ravel()), numbers.shape[1])
            columns = [pa.array(rows), pa.array(trainer.uses[rows]), vectors.cast(pa.list_(pa.float32()))]
            yield pa.RecordBatch.from_arrays(columns, ["at", "uses", "vector"])

    size = start.values.shape[1] + 1
    means = [(F.sum(F.col("vector")[i] * F.col("uses")) / F.sum("uses")).cast("float").alias(f"v{i}") for i in range(size)]
    averaged = texts.mapInArrow(trained, "at long, uses long, vector array<float>").groupBy("at").agg(*means).toPandas()
    values, spread = start.values.copy(), start.spread.copy()
    numbers = averaged.drop(columns="at").to_numpy(np.float32)
    values[averaged["at"]], spread[averaged["at"]] = numbers[:, :-1], numbers[:, -1]
    return LogBilinearModel(start.first, values, spread)


def fit_language_model(
    docs: DataFrame, most_frequent: int = MOST_FREQUENT, first_docs: int = FIRST_DOCS, least_own: int = LEAST_OWN
) -> LanguageModel:
    """Count the tokens of all ``docs`` and train the network on all of them.

    A first pass over about ``first_docs`` random documents, in one task, gives a common start, from which
    all tasks train on; ``_train`` averages the results, so the network's scores change
    slightly with the partitions.  Each task returns the vectors of its words, so there is
    one for each core or ``TASK_TOKENS`` tokens, not for each small partition.  Words with ``least_own`` occurrences have
    their own vectors, as far as they are among the ``most_frequent`` that tasks hold in memory.

    Tokens are words between ASCII blanks with A-Z lower-cased, and an end after each
    text; null texts are empty, and repeated rows count each time.  Without any
    document single counts give every text 0.
    """
    texts = docs.select("text")
    counts = _count_tokens(texts)
    ends = F.when(F.col("token") == _END, F.col("seen"))
    sums = [F.coalesce(F.sum(value), F.lit(0)) for value in (F.col("seen"), ends)]
    tokens, texts_seen, types = counts.agg(*sums, F.count("*")).first()
    vocabulary = _vocabulary(counts, most_frequent, least_own)
    network = LogBilinearModel.start(vocabulary.entry_counts(), vocabulary.first)
    if texts_seen:
        first = texts.sample(min(1.0, first_docs / texts_seen), seed=5).repartition(1)
        network = _train(first, network, vocabulary, [0.1, 0.1, 0.1])
        tasks = max(docs.sparkSession.sparkContext.defaultParallelism, tokens // TASK_TOKENS)
        network = _train(texts.coalesce(tasks), network, vocabulary, [0.1])
    return LanguageModel(counts, tokens, types, vocabulary, network)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Log10 probabilities of every whole text.

    Returns a row for each input row: ``doc_id``, ``n_tokens``, ``n_known`` (tokens
    seen in training), ``unigram_score`` (each token by its smoothed count alone)
    and ``score`` (the network).  Frequent tokens are scored where the text is read;
    the others are joined with the table of counts and summed up for each row.
    """
    vocabulary, network = model.vocabulary, model.network
    log_shared = np.log10(np.concatenate([np.ones(vocabulary.own), vocabulary.shared_totals]))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            for block in blocks((t.as_py() for t in batch.column(1)), lower=True):
                tokens = _tokens(block)
                frequent, seen, entries = _look_up(vocabulary, tokens)
                counted = np.log10(seen + 1.0)
                network_log = network.log_probabilities(entries, contexts(entries, tokens.begins)) / np.log(10)
                network_log += np.where(entries < vocabulary.own, 0, counted - log_shared[entries])
                known = frequent & (seen > 0)
                sums = [np.bincount(tokens.doc, v, block.texts) for v in (np.ones(len(known)), known, counted, network_log)]
                rare = np.concatenate([[0], np.cumsum(np.bincount(tokens.doc[~known], minlength=block.texts))])
                columns = [
                    pa.array(np.arange(row, row + block.texts)),
                    batch.column(0).slice(block.first, block.texts),
                    *(pa.array(s.astype(np.int64)) for s in sums[:2]),
                    *map(pa.array, sums[2:]),
                    pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(tokens.hashes[~known])),
                ]
                row += block.texts
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["row", "doc_id", "n_tokens", "n_known", "counted", "network", "rare"]
    schema = "row long, doc_id long, n_tokens long, n_known long, counted double, network double, rare array<long>"
    parts = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, schema), "text-scores")
    rare_counts = model.counts.where(F.col("seen") < F.lit(vocabulary.least)).select("token", F.log10(F.col("seen") + 1).alias("log_seen"))
    rare = (
        parts.select("row", F.explode("rare").alias("token"))
        .join(rare_counts, "token")
        .groupBy(F.col("row").alias("rare_row"))
        .agg(F.sum("log_seen").alias("log_seen"), F.count("*").alias("n_rare"))
    )
    joined = parts.drop("rare").join(rare, F.col("row") == F.col("rare_row"), "left").na.fill(0, ["log_seen", "n_rare"])
    unigram = F.col("counted") + F.col("log_seen") - F.col("n_tokens") * float(np.log10(model.tokens_seen + model.types + 1))
    return joined.select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.col("n_rare")).alias("n_known"),
        unigram.alias("unigram_score"),
        (F.col("network") + F.col("log_seen")).alias("score"),
    )
