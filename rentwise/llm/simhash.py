"""Near-duplicate documents by SimHash fingerprints and Golay-code keys."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.llm import golay
from rentwise.llm.components import connected_components
from rentwise.llm.storage import stored

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
#: Shingles hashed at once, which bounds memory on very long texts.
_BLOCK = 50_000
#: Bits that the keys tolerate; see ``_keys``.
MOST_BITS = 3


def fingerprint(text: str | None, words: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    A bit is set if more than half of the shingles' XXH64 values set it.  A text
    of fewer words is one shingle; a text without words has fingerprint 0.
    """
    tokens = (text or "").encode().translate(_LOWER).split()
    if not tokens:
        return 0
    count = max(1, len(tokens) - words + 1)
    votes = np.zeros(64, np.int64)
    for start in range(0, count, _BLOCK):
        block = tokens[start : start + _BLOCK + words - 1]
        shingles = zip(*(block[i:] for i in range(words)), strict=False) if len(tokens) >= words else [block]
        digests = b"".join([xxhash.xxh64_digest(b" ".join(s), seed) for s in shingles])
        votes += np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > count).tobytes(), "big")


def add_fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id``, ``text_hash`` (XXH64) and ``fingerprint`` (a signed long) for every document."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), words) for t in batch.column(2)], np.uint64)
            columns = [batch.column(0), batch.column(1), pa.array(prints.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(hashed, "doc_id long, text_hash long, fingerprint long")


def _keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys such that prints within three bits share a key.

    The 64 bits are cut into segments of 23, 23, 9 and 9.  Golay keys stand for a
    long segment with up to two wrong bits.  Each way to spread three wrong bits
    leaves one of these combinations equal, all of 33 bits or more:

    - both long segments by Golay keys, and one short segment as it is
    - one long segment as it is, and the other by Golay keys
    - one long segment and both short ones as they are
    """
    bits = prints.view(np.uint64)
    first, second, rest = ((bits >> np.uint64(at) & np.uint64((1 << size) - 1)).astype(np.int64) for at, size in ((41, 23), (18, 23), (0, 18)))
    left, right = golay.keys(first), golay.keys(second)
    both = np.where((left >= 0)[:, :, None] & (right >= 0)[:, None, :], left[:, :, None] << 12 | right[:, None, :], -1)
    both = both.reshape(len(prints), golay.MOST_KEYS**2)
    combinations = [
        (both, rest >> 9),
        (both, rest & 0x1FF),
        (right, first),
        (left, second),
        (first[:, None], rest),
        (second[:, None], rest),
    ]
    rows, keys = [], []
    for kind, (codes, exact) in enumerate(combinations):
        row, column = np.nonzero(codes >= 0)
        rows.append(row)
        keys.append(kind << 50 | codes[row, column] << 23 | exact[row])
    return np.concatenate(rows), np.concatenate(keys)


def link_fingerprints(prints: DataFrame, max_bits: int = MOST_BITS) -> DataFrame:
    """All pairs ``a < b`` of distinct values of ``fingerprint`` that differ in up to ``max_bits``.

    Prints that share a key are joined and verified in the join's own condition,
    so only true pairs come out of it.
    """
    if not 0 <= max_bits <= MOST_BITS:
        raise ValueError(f"max_bits must be 0 to {MOST_BITS}")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            rows, keys = _keys(values)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[rows])], ["key", "fingerprint"])

    keys = prints.select("fingerprint").mapInArrow(keyed, "key long, fingerprint long")
    keys = stored(keys, "golay-keys")
    left, right = (keys.select("key", F.col("fingerprint").alias(side)) for side in "ab")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return left.join(right, (left.key == right.key) & (F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def _grouped(docs: DataFrame, words: int, max_bits: int) -> DataFrame:
    """``add_fingerprints`` with the least fingerprint and the least ``doc_id`` of each row's group."""
    prints = stored(add_fingerprints(docs, words), "fingerprints")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "fingerprint-classes")
    labels = connected_components(link_fingerprints(classes, max_bits))
    members = classes.join(labels, classes.fingerprint == labels.node, "left").select(
        "fingerprint", "first_doc", F.coalesce("component", "fingerprint").alias("component")
    )
    firsts = members.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = stored(members.drop("first_doc").join(firsts, "component"), "fingerprint-components")
    return prints.join(named, "fingerprint")


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = MOST_BITS) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by ``max_bits`` or fewer differing bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (signed long) and
    ``component_id``, the smallest ``doc_id`` that can be reached over links,
    itself included.  Texts without words (null, empty, blank) have fingerprint 0
    and are linked like any other.  Rows that share a ``doc_id`` stay separate
    rows; a component without any ``doc_id`` has a null ``component_id``.

    Equal fingerprints are merged before keys are made, so exact copies cost one
    comparison however many there are.
    """
    return _grouped(docs, words, max_bits).select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, words: int = 3, max_bits: int = MOST_BITS) -> DataFrame:
    """The documents with one row left of each group that ``near_duplicates`` finds.

    The row with the group's smallest ``doc_id`` stays; of several with that id,
    the one whose text has the least hash.  Rows without an id stay only in groups
    that have no id at all.  All columns are kept as they are.
    """
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    firsts = _grouped(docs, words, max_bits).groupBy("component").agg(F.min(order).alias("first"))
    firsts = stored(firsts.select("first.doc_id", "first.text_hash"), "kept-docs")
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("kept_id"), F.xxhash64("text").alias("kept_hash"))
    kept = rows.join(
        firsts.hint("merge"), rows.kept_id.eqNullSafe(firsts.doc_id) & (rows.kept_hash == firsts.text_hash), "left_semi"
    )
    return kept.dropDuplicates(["kept_id", "kept_hash"]).select("doc.*")
