"""Languages with few texts among many of others. All texts are made up."""

import numpy as np

from tenderflow.llm import languages


def test_rare_languages_are_learned_beside_a_frequent_one(spark, monkeypatch):
    monkeypatch.setattr(languages, "FIT_ROWS", 50)
    rng = np.random.default_rng(3)
    words = {"en": "the cat and dog of house", "xa": "zuri mopa kelu", "xb": "firo gansu pelt"}
    texts = [(i, "en", " ".join(rng.choice(words["en"].split(), 8))) for i in range(5000)]
    texts += [(5000 + i, lang, words[lang]) for lang in ("xa", "xb") for i in range(3)]
    known = spark.createDataFrame(texts, "doc_id long, lang string, text string")
    pages = [(1, None, "<p>mopa zuri"), (2, None, "<p>gansu firo"), (3, None, "<p>the cat qwop asdf jkl vbnm")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r.text_language for r in languages.page_languages(table, known).collect()}
    assert found == {1: "xa", 2: "xb", 3: "en"}
