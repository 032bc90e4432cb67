"""Words are tokenised together, and give the same ids as whole texts."""

from __future__ import annotations

import os

import numpy as np

from rentwise.llm.packing import WordIds


def test_new_words_of_several_texts_take_one_call(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        known = WordIds(file.read())
    # Made-up texts.
    texts = ["Otters rest, otters eat.", "", "Zwölf  badgers\nrest.", "otters <|x|> Otters"]
    expected = [known.model.encode(text, add_special_tokens=False).ids for text in texts]
    calls, encode = [], known._encode
    monkeypatch.setattr(known, "_encode", lambda text: calls.append(text) or encode(text))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in known.ids([text.encode() for text in texts])] == expected
    assert len(calls) == 1
