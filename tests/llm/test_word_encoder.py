"""Words encoded in parts give the ids of the tokenizers library for whole texts."""

import os

import numpy as np
import pyarrow as pa
import pytest

from povista.llm import tokenfile
from povista.llm.tokenfile import WordEncoder


def library_ids(encoder, text):
    return np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32).tobytes()


@pytest.mark.parametrize("text", [
    "", " \t\n", "Plain words, in 2 sentences.", "item19## a_b-c *** (x)", "it's DON'T 'll.", "Überall, naïve; ÉCOLE!",
    "a letter whose lower case has an accent: İ. İ#", "中文, текст... ½² Ⅷ", "a<|endoftext|>b <|startoftext|>.", "zero​width\x01 é,"])
def test_ids_equal_the_library(text):
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert encoder.by_part
    assert encoder.encode(pa.array([text])) == [library_ids(encoder, text)]


def test_ids_of_many_texts_stay_apart():
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["left out", "two words", None, "", "  edges  ", "again two words", *(f"a{chr(i)}b" for i in range(128))]
    for kind in (pa.string(), pa.large_string()):
        assert encoder.encode(pa.array(texts, kind)[1:]) == [library_ids(encoder, t or "") for t in texts[1:]]
    assert encoder.encode(pa.array([], pa.string())) == []


def test_part_ids_outlast_a_full_memory(monkeypatch):
    monkeypatch.setattr(tokenfile, "REMEMBERED", 2)
    monkeypatch.setattr(tokenfile, "WORDS_AT_A_TIME", 3)
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    made, make = [], encoder._part_ids
    encoder.parts = tokenfile.Remembered(lambda part: made.append(part) or make(part))
    for text in ("some common words", "common words, again", "again 中文 it's common, again"):
        assert encoder.encode(pa.array([text])) == [library_ids(encoder, text)]
    assert made == ["some", "common", "words", ",", "again", "中文", "it's"]
