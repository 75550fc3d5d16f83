"""What Python workers keep between tasks. All texts are made up."""

import os
import weakref

import pyarrow as pa
import pytest

from tenderflow.llm import packing
from tenderflow.llm.words import Words


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_a_worker_forgets_the_words_of_packing_when_it_hashes_words(definition):
    encoder = packing._encoder(definition)
    assert packing._encoder(definition) is encoder
    known = weakref.ref(encoder)
    del encoder
    Words(pa.array(["one two"]))
    assert known() is None
