"""A log-bilinear neural language model in two steps, trained by noise-contrastive estimation.

The model first predicts a token's class and then the token within its class, so that
normalised probabilities cost two short sums however many tokens it knows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Earlier tokens that predict the next one.
CONTEXT = 4
WIDTH = 16
#: Noise classes that every training batch is told apart from, and noise tokens for each token.
NOISE = 32
NOISE_TOKENS = 1
BATCH = 1024
#: Tokens scored at once, few enough for the scores to stay in a core's cache.
SCORED = 512


def contexts(tokens: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The ``CONTEXT`` tokens before each token; token 0 stands before a text.

    ``begins`` has, for each token, the position of its text's first token.
    """
    at = np.arange(len(tokens))[:, None] - np.arange(1, CONTEXT + 1)
    return np.where(at >= begins[:, None], tokens[np.maximum(at, 0)], 0)


@dataclass
class LogBilinearModel:
    """Scores for the next class and token: a weighted sum of context vectors times a vector of their own.

    Tokens are numbered by class: class ``c`` holds those from ``first[c]`` to ``first[c + 1]``.
    ``values`` has a row for each token as context, each token as target, each class
    as target and each context position; a target's last number is its bias.
    ``spread`` sums up each row's squared slopes, by which training slows down.
    """

    first: np.ndarray
    values: np.ndarray
    spread: np.ndarray

    @classmethod
    def start(cls, counts: np.ndarray, first: np.ndarray) -> LogBilinearModel:
        """Small random vectors; the biases alone give the tokens' shares of ``counts``, all above 0."""
        random = np.random.default_rng(11)
        tokens, totals = len(counts), np.add.reduceat(counts, first[:-1])
        values = random.normal(0, 0.1, (2 * tokens + len(totals) + CONTEXT, WIDTH + 1)).astype(np.float32)
        values[tokens : 2 * tokens, WIDTH] = np.log(counts / np.repeat(totals, np.diff(first)))
        values[2 * tokens : -CONTEXT, WIDTH] = np.log(totals / totals.sum())
        values[-CONTEXT:] = 1 / CONTEXT
        return cls(first, values, np.zeros(len(values), np.float32))

    @property
    def tokens(self) -> int:
        return int(self.first[-1])

    def classes(self) -> np.ndarray:
        """Every token's class."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def predict(self, before: np.ndarray) -> np.ndarray:
        """The predicted vector for each row of context tokens, with a 1 for the bias."""
        return self.combine([self.values.take(tokens, axis=0) for tokens in before.T])

    def combine(self, vectors: list[np.ndarray]) -> np.ndarray:
        """The predicted vectors from those of the tokens at each context position."""
        predicted = vectors[0] * self.values[-CONTEXT]
        for position in range(1, CONTEXT):
            predicted += vectors[position] * self.values[position - CONTEXT]
        predicted[:, WIDTH] = 1
        return predicted

    def log_probabilities(self, tokens: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Natural log of each token's chance after its context, normalised over all tokens."""
        predicted, classes = self.predict(before), self.classes()[tokens]
        total = _log_chances(predicted, self.values[2 * self.tokens : -CONTEXT], classes)
        order = np.argsort(classes, kind="stable")
        ends = np.searchsorted(classes[order], np.arange(len(self.first)))
        for c in np.flatnonzero((np.diff(ends) > 0) & (np.diff(self.first) > 1)):
            at = order[ends[c] : ends[c + 1]]
            members = self.values[self.tokens + self.first[c] : self.tokens + self.first[c + 1]]
            total[at] += _log_chances(predicted[at], members, tokens[at] - self.first[c])
        return total


def _log_chances(predicted: np.ndarray, targets: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Natural log of the chance of each row's ``own`` target among all ``targets``."""
    scores = (predicted * targets.take(own, axis=0)).sum(axis=1, dtype=np.float64)
    total = np.empty(len(own), np.float32)
    binary, ones = np.ascontiguousarray(targets.T) / np.float32(np.log(2)), np.ones(len(targets), np.float32)
    for at in range(0, len(own), SCORED):
        block = predicted[at : at + SCORED] @ binary
        total[at : at + SCORED] = np.exp2(block, out=block) @ ones
    return scores - np.log(total, dtype=np.float64)


class Trainer:
    """Trains a copy of a model on batches of tokens; only the rows that a batch uses change.

    Noise classes are drawn evenly from all, in turn, so that a rare class meets as
    much noise as a frequent one; noise tokens evenly from the token's own class.
    ``uses`` counts how often the texts used each row.
    """

    def __init__(self, model: LogBilinearModel, rate: float) -> None:
        self.model = LogBilinearModel(model.first, model.values.copy(), model.spread.copy())
        self.rate, self.uses = rate, np.zeros(len(model.values), np.int64)
        self.random = np.random.default_rng(13)
        self.turn = np.zeros(0, np.int64)
        self.classes, self.sizes = model.classes(), np.diff(model.first)

    def train(self, tokens: np.ndarray, before: np.ndarray) -> None:
        """One pass over the tokens, each told apart from noise."""
        for at in range(0, len(tokens), BATCH):
            self._step(tokens[at : at + BATCH], before[at : at + BATCH])
        known = self.model.tokens
        for rows in (before.ravel(), known + tokens, 2 * known + self.classes[tokens]):
            self.uses += np.bincount(rows, minlength=len(self.uses))
        self.uses[-CONTEXT:] += len(tokens)

    def _step(self, tokens: np.ndarray, before: np.ndarray) -> None:
        values, known, number = self.model.values, self.model.tokens, len(self.sizes)
        if len(self.turn) < NOISE:
            self.turn = np.concatenate([self.turn, *(self.random.permutation(number) for _ in range(NOISE // number + 1))])
        noise, self.turn = 2 * known + self.turn[:NOISE], self.turn[NOISE:]
        earlier = [values.take(at, axis=0) for at in before.T]
        predicted, classes = self.model.combine(earlier), self.classes[tokens]

        own = values.take(2 * known + classes, axis=0)
        offset = np.float32(np.log(NOISE / number))
        pull = _missing((predicted * own).sum(axis=1) - offset)
        push = _missing(offset - predicted @ values[noise].T)
        wanted = pull[:, None] * own - push @ values[noise]
        slopes = [(2 * known + classes, pull[:, None] * predicted), (noise, -push.T @ predicted)]

        among = np.flatnonzero(self.sizes[classes] > 1)
        if len(among):
            sizes, context = self.sizes[classes[among]], predicted[among]
            drawn = self.random.random((NOISE_TOKENS, len(among)), np.float32) * sizes
            others = known + self.model.first[classes[among]] + np.minimum(drawn.astype(np.int64), sizes - 1)
            offset = np.log(NOISE_TOKENS / sizes).astype(np.float32)
            for rows, sign in ((known + tokens[among], 1), *((row, -1) for row in others)):
                target = values.take(rows, axis=0)
                pull = sign * _missing(sign * ((context * target).sum(axis=1) - offset))
                wanted[among] += pull[:, None] * target
                slopes.append((rows, pull[:, None] * context))

        wanted[:, WIDTH] = 0
        slopes.append(self._context_slopes(tokens, before, wanted))
        gates = np.stack([np.einsum("ij,ij->j", wanted, vectors) for vectors in earlier])
        slopes.append((len(values) - CONTEXT + np.arange(CONTEXT), gates))
        self._climb(np.concatenate([rows for rows, _ in slopes]), np.concatenate([slope for _, slope in slopes]))

    def _context_slopes(self, tokens: np.ndarray, before: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and slopes of the context tokens, those of one place in the text already added up.

        Where a context reaches back beyond its text, the slope belongs to token 0, which is the last row.
        """
        number = len(tokens)
        rows = np.concatenate([before[0, ::-1], tokens[:-1], [0]])
        slopes = np.zeros((len(rows), WIDTH + 1), np.float32)
        for position in range(CONTEXT):
            part = wanted * self.model.values[position - CONTEXT]
            at = CONTEXT - 1 - position
            outside = np.flatnonzero(rows[at : at + number] != before[:, position])
            slopes[-1] += part[outside].sum(axis=0)
            part[outside] = 0
            slopes[at : at + number] += part
        return rows, slopes

    def _climb(self, rows: np.ndarray, slopes: np.ndarray) -> None:
        """Add up the slopes of each row and step along them, ever more slowly."""
        order = np.argsort(rows, kind="stable")
        rows = rows[order]
        first = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
        rows, slopes = rows[first], np.add.reduceat(slopes.take(order, axis=0), first, axis=0)
        self.model.spread[rows] += (slopes**2).mean(axis=1)
        self.model.values[rows] += self.rate * slopes / np.sqrt(self.model.spread[rows] + 1e-6)[:, None]


def _missing(scores: np.ndarray) -> np.ndarray:
    """How far the chance that follows from each score is from 1."""
    return 1 / (1 + np.exp(np.clip(scores, -30, 30)))
