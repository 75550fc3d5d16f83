"""The corpus pipeline on a small made-up table folder with repeated ids and rows without one."""

import numpy as np
import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, source string, lang string"


def _prose(seed, size=60):
    return " ".join(f"w{n}" for n in np.random.default_rng(seed).integers(0, 400, size))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    texts = [(i, _prose(i) if i % 4 else " ".join(["BUY!! NOW!!"] * 30)) for i in range(1, 200)]
    key = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"  # made up
    texts += [
        (300, _prose(1)),  # a copy of 1
        (300, _prose(300)),  # another text with the same id
        (301, _prose(301)),
        (301, _prose(301)),  # a repeated row
        (302, f"{_prose(302)} one two three four five six seven eight nine ten"),
        (303, f'{_prose(303)} api_key = "{key}" {_prose(304)}'),
        (None, f'{_prose(305)} api_key = "{key[::-1]}" {_prose(306)}'),
    ]
    spark.createDataFrame([(i, t, "s", "en") for i, t in texts], DOCS).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i % 4 > 0), 0) for i in range(1, 200) if i % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    item = [(1, "One two three, four five six seven eight nine ten")]
    spark.createDataFrame(item, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_takes_its_own_documents_and_no_others(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns

    docs = corpus_pipeline.keep_good_texts(spark, docs, folder).cache()
    ids = [r.doc_id for r in docs.collect()]
    assert docs.columns == columns and {i for i in ids if i and i < 200} == {i for i in range(1, 200) if i % 4}
    assert len(ids) == 150 + 7

    docs = corpus_pipeline.keep_one_of_each_group(spark, docs, folder).cache()
    left = {(r.doc_id, r.text) for r in docs.collect()}
    assert docs.columns == columns and docs.count() == len(left)
    assert (1, _prose(1)) in left and (300, _prose(300)) in left and (300, _prose(1)) not in left

    docs = corpus_pipeline.drop_benchmark_passages(spark, docs, folder).cache()
    assert docs.columns == columns and {r.doc_id for r in docs.collect()} == {i for i, _ in left} - {302}

    masked = corpus_pipeline.hide_secrets(spark, docs, folder)
    assert masked.columns == columns and masked.count() == docs.count()


def test_all_stages_pack_what_is_left(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    want = {i for i in range(1, 200) if i % 4} | {300, 301, 303, None}
    assert {r.doc_id for r in packed} == want
