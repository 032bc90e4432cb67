"""Alignment of the tokens that two tokenizers cut the same texts into."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.llm.frequent import least_frequent
from rentwise.llm.storage import stored

#: Id pairs whose corpus-wide counts every task holds in memory; the counts of rarer ones are joined.
MOST_FREQUENT = 200_000
#: Documents whose alignments are held at once.
_DOCS_AT_ONCE = 200
#: Neither tokenizer joins a space to what stands before it, unless that is white space too.  A text's last space isn't cut off.
_CUT = re.compile(r"(?<=\S)(?= .)", re.DOTALL)
_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, pairs array<long>, uses array<long>"


def byte_level_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, for
    the characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}


#: How the byte-level tokenizer splits a text before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_Alignment = tuple[int, int, int, str, bytes]


class Aligner:
    """Aligns texts piece by piece and remembers the pieces.

    A text is cut before spaces that follow a word, where both tokenizers always
    begin a token, so each distinct piece is tokenised and aligned once.
    """

    #: Pieces that are remembered at most, and their longest.
    MOST = 300_000
    LONGEST = 100

    def __init__(self, byte_tokenizer: str, piece_model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        letters, content = byte_level_letters(), json.loads(byte_tokenizer)
        special = {token["id"] for token in content["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, t)): i for t, i in content["model"]["vocab"].items() if i not in special}
        self.a = Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.a_bytes = {i: token for token, i in ranks.items()}
        self.b = SentencePieceProcessor(model_proto=piece_model)
        names = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        self.b_bytes = {
            i: bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)
        }
        self.known: dict[str, _Alignment | None] = {}

    def _align(self, pieces: list[str]) -> list[_Alignment | None]:
        """For each piece its numbers of tokens and groups, the groups as text, and their links.

        The pieces are aligned as one text; all but the last must end with a word.
        None stands for a piece that a tokenizer changes.
        """
        whole = "".join(pieces)
        a_ids = self.a.encode_ordinary(whole)
        b_ids = [i for ids in self.b.encode([piece[1:] for piece in pieces], num_threads=1) for i in ids]
        a_parts, b_parts = list(map(self.a_bytes.__getitem__, a_ids)), list(map(self.b_bytes.__getitem__, b_ids))
        if not whole.encode() == b"".join(a_parts) == b"".join(b_parts):
            half = len(pieces) // 2
            return self._align(pieces[:half]) + self._align(pieces[half:]) if half else [None]
        # From the byte where a token ends to the number of tokens up to there.
        a_ends = dict(zip(accumulate(map(len, a_parts)), count(1)))
        b_ends = dict(zip(accumulate(map(len, b_parts)), count(1)))
        common = sorted(a_ends.keys() & b_ends.keys())
        a_cuts, b_cuts = [0, *map(a_ends.__getitem__, common)], [0, *map(b_ends.__getitem__, common)]
        a_names, b_names = list(map(str, a_ids)), list(map(str, b_ids))
        groups = [
            f"{','.join(a_names[a_from:a_to])}|{','.join(b_names[b_from:b_to])}"
            for a_from, a_to, b_from, b_to in zip(a_cuts, a_cuts[1:], b_cuts, b_cuts[1:])
        ]
        # In each group just the last tokens end together.
        links = (np.array(a_ids)[np.array(a_cuts[1:]) - 1] << 32 | np.array(b_ids)[np.array(b_cuts[1:]) - 1]).tobytes()
        found, group_at = [], dict(zip(common, count(1)))
        first = 0
        for end in accumulate(len(piece.encode()) for piece in pieces):
            last = group_at[end]
            counts = a_cuts[last] - a_cuts[first], b_cuts[last] - b_cuts[first], last - first
            found.append((*counts, ";".join(groups[first:last]), links[8 * first : 8 * last]))
            first = last
        return found

    def texts(self, texts: list[str | None]) -> list[tuple[int, int, int, str, np.ndarray, np.ndarray]]:
        """For each text ``n_a``, ``n_b``, ``n_groups``, ``groups``, and the distinct links with their uses."""
        cut = [_CUT.split(" " + text) if text else [] for text in texts]
        fresh = set().union(*cut).difference(self.known)
        if len(self.known) + len(fresh) > self.MOST:
            self.known, fresh = {}, set().union(*cut)
        odd = [piece for piece in fresh if piece[-1].isspace()]
        plain = list(fresh.difference(odd))
        self.known.update(zip(plain, self._align(plain) if plain else []))
        self.known.update((piece, self._align([piece])[0]) for piece in odd)
        none = (0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64))
        rows = []
        for pieces in cut:
            found = [self.known[piece] for piece in pieces]
            if not found or None in found:
                rows.append(none)
                continue
            n_a, n_b, n_groups, groups, links = zip(*found)
            pairs, uses = np.unique(np.frombuffer(b"".join(links), np.int64), return_counts=True)
            rows.append((sum(n_a), sum(n_b), sum(n_groups), ";".join(groups), pairs, uses))
        for piece in fresh:
            if len(piece) > self.LONGEST:
                del self.known[piece]
        return rows


@lru_cache(maxsize=1)
def _aligner(byte_tokenizer: str, piece_model: bytes) -> Aligner:
    """One memory of pieces for all tasks of a Python worker."""
    return Aligner(byte_tokenizer, piece_model)


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: bytes) -> DataFrame:
    """Tokenise every text, with a space before it, by two tokenizers and group the tokens that span the same bytes.

    ``byte_tokenizer`` is the content of a ``tokenizers`` JSON file with a byte-level
    vocabulary (A), ``piece_model`` that of a ``sentencepiece`` model with byte
    fallback that puts a space before a text (B).  Returns a row for each document:
    ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, ``n_groups``, the
    ``groups`` as text (``a1,a2|b1;a3|b2,b3``: ids of A and B), and the distinct
    ``pairs`` of ids whose tokens end together (A's id times 2^32 plus B's) with
    their ``uses`` in the text.

    Null and empty texts, and those that a tokenizer changes, have no tokens: zeros,
    an empty text and empty arrays.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_tokenizer, piece_model)
        for batch in batches:
            for at in range(0, batch.num_rows, _DOCS_AT_ONCE):
                doc_ids, texts = batch.slice(at, _DOCS_AT_ONCE).columns
                *counts, pairs, uses = zip(*aligner.texts(texts.to_pylist()), strict=True)
                ends = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(values))) for values in (pairs, uses)]
                yield pa.RecordBatch.from_arrays([doc_ids, *map(pa.array, counts), *lists], names)

    names = [field.split()[0] for field in _ALIGNED.split(", ")]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(aligned, _ALIGNED)


def with_link_counts(aligned: DataFrame, most_frequent: int = MOST_FREQUENT) -> DataFrame:
    """Weigh every document's links by how often the corpus links the same ids.

    Takes rows with ``pairs`` and ``uses``, as ``align_tokens`` returns them, and puts in
    their place ``n_links``, ``n_best`` (links whose pair is the most frequent one of
    its B id, ties included) and ``count_sum`` (the pairs' counts, summed up over links).

    The ``most_frequent`` pairs are broadcast and cover nearly all links without a
    shuffle; the others are joined with the table of counts.
    """
    rows = stored(aligned.withColumn("link_row", F.monotonically_increasing_id()), "alignments")
    links = rows.select("link_row", F.inline(F.arrays_zip("pairs", "uses"))).toDF("row", "pair", "uses")
    b_id = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
    totals = stored(links.groupBy("pair").agg(F.sum("uses").alias("total")).withColumn("b_id", b_id), "link-totals")
    highest = totals.groupBy("b_id").agg(F.max("total").alias("highest"))
    is_best = F.col("total") == F.col("highest")
    counts = stored(totals.join(highest, "b_id").select("pair", "total", is_best.alias("is_best")), "link-counts")
    is_frequent = F.col("total") >= F.lit(least_frequent(counts, "total", most_frequent))
    frequent = F.broadcast(counts.where(is_frequent))
    rare = links.join(frequent.select("pair"), "pair", "left_anti").join(counts.where(~is_frequent), "pair")
    weighed = links.join(frequent, "pair").unionByName(rare)
    sums = weighed.groupBy("row").agg(
        F.sum("uses").alias("n_links"),
        F.sum(F.when(F.col("is_best"), F.col("uses")).otherwise(0)).alias("n_best"),
        F.sum(F.col("uses") * F.col("total")).alias("count_sum"),
    )
    joined = rows.drop("pairs", "uses").join(sums.hint("merge"), F.col("link_row") == F.col("row"), "left")
    return joined.drop("link_row", "row").na.fill(0, ["n_links", "n_best", "count_sum"])
