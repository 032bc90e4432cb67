"""Alignment of two tokenizers against a plain version that tokenises whole texts."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rentwise.llm.alignment import Aligner, align_tokens, with_link_counts
from tests.llm import brute


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as tokenizer, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as model:
        return tokenizer.read(), model.read()


def made_up_texts():
    """Invented texts with odd white space, special tokens, rare letters and a long one."""
    draw = random.Random(4)
    words = ["the", "don't", "Größe", "дом", "漢字", "🦊x", "a\r", "\n", "\t ", "", "", "1234567", "...", "<|endoftext|>", "</s>", "e\u0301", "\u00a0", "\x1c", "\u2003b", "it's", "{\r", "\x85"]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 30))) for _ in range(300)]
    return [*texts, None, "", " ", "  ", "\n ", "a ▁ b", "x" * 5000, "<0x41>", "\0", "the house " * 3000, texts[0]]


def test_alignment_equals_whole_texts(spark, files):
    texts = made_up_texts()
    a = Tokenizer.from_str(files[0])
    a.encode_special_tokens = True
    own = Aligner(*files)
    expected = brute.align_tokens(texts, a, SentencePieceProcessor(model_proto=files[1]), own.a_bytes, own.b_bytes)
    assert sum(n_a == 0 for n_a, *_ in expected) < 20
    docs = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)], "doc_id long, text string, pairs int").repartition(4)
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    for most in (200_000, 50):  # With few pairs in memory, the others are joined.
        got = with_link_counts(align_tokens(docs, *files), most).orderBy("doc_id").select(*names).collect()
        assert [tuple(row) for row in got] == expected


def test_empty_and_repeated_rows(spark, files):
    docs = spark.createDataFrame([(None, "the house"), (1, "the house"), (1, "the house"), (2, None)], "doc_id long, text string")
    assert with_link_counts(align_tokens(docs.limit(0), *files)).count() == 0
    got = with_link_counts(align_tokens(docs, *files)).collect()
    assert sorted(row.count_sum for row in got) == [0, 6, 6, 6]
