"""Packing tokenised documents into fixed-length training sequences."""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.llm.numbering import number_within

#: Documents that are tokenised together and whose ids are held at once.
_DOCS_AT_ONCE = 100
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_PIECES = "doc_id long, piece int, start long, length long, ids binary"


class WordIds:
    """The ids of words, remembered from one call to the next.

    Words are remembered in two generations: when the younger is full the older is
    forgotten, so frequent words stay and memory is bounded.
    """

    #: Words in a generation.
    MOST = 250_000

    def __init__(self, tokenizer: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_str(tokenizer)
        self.young: dict[bytes, bytes] = {}
        self.old: dict[bytes, bytes] = {}
        self.mark = self._encode("\0")[0]
        self.stops = {stop: self._bytes(self._encode(stop.decode())) for stop in (b".", b",")}

    def _encode(self, text: str) -> list[int]:
        # The fast call leaves out the tokens' places in the text.
        return self.model.encode_batch_fast([text], add_special_tokens=False)[0].ids

    @staticmethod
    def _bytes(ids: list[int] | np.ndarray) -> bytes:
        return np.asarray(ids, "<u4").tobytes()

    def ids(self, texts: list[bytes]) -> list[bytes]:
        """The ids of UTF-8 texts as unsigned 32-bit little-endian numbers; new words of all texts are learned together."""
        # Texts that spell out a special token keep their case, as case decides if it is one.
        split = [(text if b"<|" in text else text.translate(_LOWER)).split() for text in texts]
        if fresh := set().union(*split).difference(self.young):
            if len(self.young) + len(fresh) > self.MOST:
                self.young, self.old = {}, self.young
                fresh = set().union(*split)
            self._learn(fresh)
        return [b"".join(map(self.young.__getitem__, words)) for words in split]

    def _learn(self, words: set[bytes]) -> None:
        young, old = self.young, self.old
        unknown, stopped = set(), []
        for word in words:
            if word in old:
                young[word] = old[word]
            elif word[-1:] in self.stops and word[-2:-1].isalpha():
                stopped.append(word)
                if word[:-1] not in young and word[:-1] not in old:
                    unknown.add(word[:-1])
            else:
                unknown.add(word)
        # Many words are encoded as one text with a mark after each; words that hold the mark go alone.
        plain = [word for word in unknown if b"\0" not in word]
        ids = np.array(self._encode(" \0 ".join([*(word.decode() for word in plain), ""])), "<u4")
        ends = np.flatnonzero(ids == self.mark)
        flat, start = ids.tobytes(), 0
        for word, end in zip(plain, ends.tolist(), strict=True):
            young[word] = flat[4 * start : 4 * end]
            start = end + 1
        for word in unknown.difference(plain):
            young[word] = self._bytes(self._encode(word.decode()))
        for word in stopped:
            core = word[:-1]
            young[word] = (young[core] if core in young else old[core]) + self.stops[word[-1:]]


@lru_cache(maxsize=1)
def _word_ids(tokenizer: str) -> WordIds:
    """One memory of words for all tasks of a Python worker."""
    return WordIds(tokenizer)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Tokenise ``docs`` and cut every document into pieces of at most ``capacity`` ids.

    ``tokenizer`` is the content of a ``tokenizers`` JSON file whose pre-tokeniser
    never joins words across blanks.  ``end_id`` is added to each document.
    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before
    it), ``length`` and ``ids`` (unsigned 32-bit little-endian).  Null and empty
    texts are one piece that holds just ``end_id``.

    The ids of a word do not depend on its neighbours, so a worker tokenises frequent
    words once and joins remembered ids after that.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _word_ids(tokenizer)
        end, width = np.array([end_id], "<u4").tobytes(), 4 * capacity
        for batch in batches:
            for at in range(0, batch.num_rows, _DOCS_AT_ONCE):
                rows = []
                doc_ids, texts = batch.slice(at, _DOCS_AT_ONCE).columns
                all_ids = known.ids([text or b"" for text in texts.to_pylist()])
                for doc_id, ids in zip(doc_ids.to_pylist(), (ids + end for ids in all_ids), strict=True):
                    for number, start in enumerate(range(0, len(ids), width)):
                        piece = ids[start : start + width]
                        rows.append((doc_id, number, start // 4, len(piece) // 4, piece))
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    schema = pa.schema(
        {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
    )
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(pieces, _PIECES)


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Plan bins of ``capacity`` for ``counts`` items of each length.

    Items above a third of the capacity fit at most twice into a bin.  From the
    longest on, each is matched with the longest that still fits beside it.  Shorter
    items then go, longest first, where they leave the smallest gap, and open new
    bins only when none has room.  Items of one length are handled together, so
    work and result are bounded by the capacity, not by the number of items.

    Returns rows (length, first item, first bin, items per bin, offset): from its
    first item on, until the next row of that length, item i goes into bin
    ``first bin + (i - first item) // items per bin``.
    """
    left = {length: n for length, n in counts.items() if n}
    if left and not 0 < min(left) <= max(left) <= capacity:
        raise ValueError("lengths must be from 1 to the capacity")
    rows: list[tuple[int, int, int, int, int]] = []
    placed: dict[int, int] = defaultdict(int)
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left -> (first bin, bins)
    open_gaps: list[int] = []
    bins = 0

    def put(length: int, items: int, first_bin: int, per_bin: int, offset: int) -> None:
        rows.append((length, placed[length], first_bin, per_bin, offset))
        placed[length] += items

    def leave(gap: int, first_bin: int, number: int) -> None:
        if gap and number:
            if not gaps[gap]:
                insort(open_gaps, gap)
            gaps[gap].append((first_bin, number))

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        length = large[-1]
        at = bisect_left(large, capacity - length + 1) - 1
        partner = large[at] if at >= 0 else None
        if partner is None:
            number, used = left[length], length
            put(length, number, bins, 1, 0)
        elif partner == length and left[length] > 1:
            number, used = left[length] // 2, 2 * length
            put(length, 2 * number, bins, 2, 0)
            left[length] -= number
        elif partner == length:
            # The last one of its length: match it with the next shorter length.
            partner = large[at - 1] if at else None
            number, used = 1, length + (partner or 0)
            put(length, 1, bins, 1, 0)
        else:
            number, used = min(left[length], left[partner]), length + partner
            put(length, number, bins, 1, 0)
        if partner is not None and partner != length:
            put(partner, number, bins, 1, length)
            left[partner] -= number
        left[length] -= number
        leave(capacity - used, bins, number)
        bins += number
        large = [x for x in large if left[x]]

    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(open_gaps, length)
            if at == len(open_gaps):
                gap, first_bin = capacity, bins
                per_bin = gap // length
                number = -(-left[length] // per_bin)
                bins += number
            else:
                gap = open_gaps[at]
                first_bin, number = gaps[gap].pop()
                if not gaps[gap]:
                    open_gaps.pop(at)
                per_bin = gap // length
            full = min(number, left[length] // per_bin)
            if full:
                put(length, full * per_bin, first_bin, per_bin, capacity - gap)
                left[length] -= full * per_bin
                leave(gap - per_bin * length, first_bin, full)
            if full < number:
                rest = left[length]
                if rest:
                    put(length, rest, first_bin + full, rest, capacity - gap)
                    left[length] = 0
                    leave(gap - rest * length, first_bin + full, 1)
                    full += 1
                leave(gap, first_bin + full, number - full)
    return rows


def pack(pieces: DataFrame, capacity: int, order: list[str]) -> DataFrame:
    """Give each piece its ``sequence_id`` and its ``offset`` there, for as few sequences as possible.

    ``pieces`` has a ``length`` of 1 to ``capacity``; all its columns are kept, and
    stored and shuffled once.  Only the number of pieces of each length (at most
    ``capacity`` rows) goes to the driver, where ``plan_bins`` matches lengths; the
    plan, bounded in the same way, is broadcast.  Pieces are numbered within
    their length across partitions, so one plan covers the corpus whatever its
    size, and a common length is no burden to one task.
    """
    numbered = number_within(pieces, ["length"], order, "item")
    counts = {r["length"]: r["items"] for r in numbered.groupBy("length").agg(F.max("item") + 1).toDF("length", "items").collect()}
    fields = "length long, first_item long, first_bin long, per_bin long, start long"
    rows = pieces.sparkSession.createDataFrame(plan_bins(counts, capacity), fields)
    plan = rows.groupBy(F.col("length").alias("_length")).agg(
        F.array_sort(F.collect_list(F.struct("first_item", "first_bin", "per_bin", "start"))).alias("_plan")
    )
    # The plan's last row that begins at or before the item holds for it.
    row = F.element_at(F.filter("_plan", lambda r: r["first_item"] <= F.col("item")), -1)
    placed = numbered.join(F.broadcast(plan), F.col("length") == F.col("_length")).withColumn("_row", row)
    past = F.col("item") - F.col("_row.first_item")
    return placed.select(
        *pieces.columns,
        (F.col("_row.first_bin") + F.call_function("div", past, F.col("_row.per_bin"))).alias("sequence_id"),
        (F.col("_row.start") + past % F.col("_row.per_bin") * F.col("length")).alias("offset"),
    )
