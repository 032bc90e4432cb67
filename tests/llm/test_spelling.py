"""Spelling variants against a plain version that compares all words, on made-up words."""

import random
from collections import Counter

from rentwise.llm.spelling import count_words, group_variants, words_in
from tests.llm import brute


def test_variants_equal_a_comparison_of_all_words(spark):
    draw = random.Random(2)
    words = {"".join(draw.choices("abé", k=draw.randint(1, 6))): draw.choice([3, 5, 6, 11, 12, 40, 90]) for _ in range(400)}
    # Chains of forms, repeated letters and words without any near one.
    words |= {"aaaaaaaa": 3, "aaaaaaaaa": 6, "aaaaaaaaaa": 12, "aaaaaaaaaaa": 24, "zzzzzzzz": 7, "ÿÿÿ": 3, "": 1}
    rows = [*words.items(), (None, 4), ("lost", None)]
    got = group_variants(spark.createDataFrame(rows, "word string, n long").repartition(5)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(brute.group_variants(words), key=repr)


def test_repeated_words_are_summed_up(spark):
    rows = spark.createDataFrame([("house", 2), ("house", 2), ("mouse", 9)], "word string, n long")
    assert {tuple(row) for row in group_variants(rows).collect()} == {("house", "mouse", "mouse", 4, 1, 9), ("mouse", None, "mouse", 9, 1, None)}


def test_words_of_texts(spark):
    texts = ["Größe, GRÖSSE größe... x2y", None, "", "größe " * 5000]
    docs = spark.createDataFrame([(i, text, "w") for i, text in enumerate(texts)], "doc_id long, text string, word string")
    counts = {row.word: row.n for row in count_words(words_in(docs), least_chars=1, least_count=1).collect()}
    assert counts == dict(Counter({"größe": 5002, "grÖsse": 1, "x": 1, "y": 1}))
    assert group_variants(count_words(words_in(docs.limit(0)))).count() == 0
