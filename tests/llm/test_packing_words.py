"""Token ids of single words. All texts are made up."""

import os

import pytest

from tenderflow.llm import packing


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_plain_words_get_the_ids_of_the_whole_tokenizer_without_a_run_of_it(definition, monkeypatch):
    encoder = packing._Encoder(definition)
    text = "Neverseenbefore words, ANOTHERunseenword and qzxv"
    want = encoder.whole(text)
    runs, whole = [], encoder.whole
    monkeypatch.setattr(encoder, "whole", lambda word: runs.append(word) or whole(word))
    assert encoder.encode(text) == want
    assert runs == [","]
