"""Counts of words, symbols and repetition for many texts at once."""

from __future__ import annotations

import numpy as np

from rentwise.llm.bytewords import Block, mix

#: Characters that mark mark-up debris and menus rather than prose.
SYMBOLS = b"#*$%&|<>"
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeats(hashes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each hash occurs in its text, and whether it is the one counted first."""
    keys = mix(hashes + (doc.astype(np.uint64) + np.uint64(1)) * np.uint64(0xA24BAED4963EE407))
    _, first, inverse, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    is_first = np.zeros(len(keys), bool)
    is_first[first] = True
    return counts[inverse], is_first


def text_counts(block: Block) -> dict[str, np.ndarray]:
    """The five counts of every text in a block.

    ``word_chars`` are the code points in words; ``n_dup_lines`` the lines with a
    word that equal an earlier line; ``n_repeat_words`` the words inside three-word
    windows found twice or more in the text, the first occurrence included.
    """
    starts, ends, doc = block.starts, block.ends, block.doc

    def per_text(docs: np.ndarray) -> np.ndarray:
        return np.bincount(docs, minlength=block.texts)

    lead = np.zeros(len(block.data) + 1, np.int64)
    np.cumsum((block.data & 0xC0) != 0x80, out=lead[1:])

    stops = np.flatnonzero(block.data == 10)
    begins = np.concatenate([[0], stops[:-1] + 1]) if len(stops) else stops
    has_word = np.searchsorted(starts, stops) > np.searchsorted(starts, begins)
    begins, stops = begins[has_word], stops[has_word]
    line_doc = np.searchsorted(block.bounds, begins, side="right") - 1
    _, new_line = _repeats(block.hashes(begins, stops), line_doc)

    words = block.words()
    repeated = np.zeros(len(words) + 2, bool)
    if len(words) > 2:
        whole = np.flatnonzero(doc[:-2] == doc[2:])
        windows = mix(mix(words[whole]) + words[whole + 1]) + words[whole + 2]
        often, _ = _repeats(windows, doc[whole])
        twice = whole[often > 1]
        for shift in range(3):
            repeated[twice + shift] = True
    values = (
        per_text(doc),
        np.bincount(doc, lead[ends] - lead[starts], block.texts).astype(np.int64),
        block.sums(_IS_SYMBOL[block.data]),
        per_text(line_doc[~new_line]),
        per_text(doc[repeated[: len(doc)]]),
    )
    return dict(zip(COUNTS, values, strict=True))
