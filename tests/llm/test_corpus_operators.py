"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests. They include null, empty and repeated
rows, and a column whose name clashes with those of the operators.
"""

import io
import os
import re
import zipfile
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tenderflow.llm import packing, web_archives
from tenderflow.llm.decontamination import benchmark_hits, passage_offsets
from tenderflow.llm.labelled import bounded
from tenderflow.llm.languages import page_languages
from tenderflow.llm.near_duplicates import near_duplicates
from tenderflow.llm.neighbours import nearest_neighbours
from tenderflow.llm.quality import quality_scores
from tenderflow.llm.repeated_passages import remove_repeated_passages
from tenderflow.llm.secrets import find_secrets, mask_secrets
from tenderflow.llm.toxicity import toxicity_scores

DOCS = "doc_id long, text string, score string"


def _prose(seed, size, vocabulary=400):
    rng = np.random.default_rng(seed)
    return [f"w{n}" for n in rng.integers(0, vocabulary, size)]


def _documents():
    base = _prose(1, 120)
    changed = [w if i not in (30, 90) else "other" for i, w in enumerate(base)]
    passage = _prose(2, 60)
    rows = [
        (1, " ".join(base)),
        (2, " ".join(changed).upper()),
        (3, "\t".join(base)),
        (4, " ".join(_prose(3, 80) + passage)),
        (5, " ".join(passage + _prose(4, 80) + passage)),
        (6, "two words"),
        (7, "Two  words\n"),
        (8, ""),
        (9, None),
        (10, " \n"),
        (11, "the " * 70),
        (12, " ".join(_prose(5, 3000))),
        (12, " ".join(_prose(5, 3000))),
    ]
    return [(doc_id, text, "own column") for doc_id, text in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_documents(), DOCS).repartition(3).cache()


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_near_duplicates_equal_all_pairs(docs, spark):
    sets = {}
    for doc_id, text, _ in _documents():
        words = _words((text or "").lower())
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                group[b] = min(group[b], group[a])
    rows = near_duplicates(docs).collect()
    assert len(rows) == len(_documents())
    for row in rows:
        assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), group[row.doc_id])
        assert row.kept == (row.doc_id == row.component_id)
    assert group[2] == 1 and group[7] == 6
    assert near_duplicates(docs.limit(0)).count() == 0


def test_repeated_passages_equal_all_windows(docs):
    windows = Counter(tuple(w[i : i + 35]) for _, t, _ in _documents() for w in [_words(t)] for i in range(len(w) - 34))
    want = Counter()
    for doc_id, text, _ in _documents():
        words = _words(text)
        gone = {i + k for i in range(len(words) - 34) if windows[tuple(words[i : i + 35])] > 1 for k in range(35)}
        want[(doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))] += 1
    assert Counter(map(tuple, remove_repeated_passages(docs).collect())) == want
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_benchmark_passages_with_original_offsets(spark):
    item = "One two, three four five six seven eight nine ten eleven."
    text = "Él dijo: ONE two three-four five six seven eight nine TEN! Short item"
    rows = spark.createDataFrame([(1, text, "x"), (2, None, "x"), (3, "one two three", "x")], DOCS)
    benchmark = spark.createDataFrame([(7, item), (8, "short item"), (9, ""), (10, None)], "item_id long, text string")
    found = {r.doc_id: r for r in benchmark_hits(rows, benchmark).collect()}
    hit = found[1].benchmark
    assert hit.item_ids == [7, 8] and found[1].score == "x"
    assert [tuple(s) for s in hit.hit_words] == [(2, 14)]
    assert [text[a:b] for a, b in passage_offsets(text, hit.hit_words)] == [text[9:]]
    assert found[2].benchmark.n_words == 0 and found[3].benchmark.hit_words == []


def test_packing_is_a_partition_of_all_tokens(docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    pieces = packing.pack_documents(docs, file).collect()
    sequences = {}
    texts = {i: t for i, t, _ in _documents()}
    for p in pieces:
        ids = tokenizer.encode(texts[p.doc_id] or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(p.ids, "<u4").tolist() == ids[p.start : p.start + p.length] and p.doc_tokens == len(ids)
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096 and end & (end - 1) == 0
    total = sum(len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for _, t, _ in _documents())
    assert sum(p.length for p in pieces) == total


def test_neighbours_find_copies_and_skip_odd_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(400, 8)).astype(np.float32)
    vectors[100:140] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [None] * 8), (1004, [1.0]), (5, rows[5][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = nearest_neighbours(table, table.where("vec_id % 100 = 0")).collect()
    for query in (0, 100, 200, 300):
        away = np.sqrt(np.square(vectors.astype(float) - vectors[query].astype(float)).sum(1))
        want = [i for i in np.lexsort((np.arange(400), away)) if i != query][:10]
        got = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [g[1] for g in got] == want
        assert np.allclose([g[2] for g in got], away[want])
    assert {r.query_id for r in found} == {0, 100, 200, 300}


def test_archives_round_trip(spark):
    pages = [(1, "http://a.org/1", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://a.org/\n3", None), (4, "u", ""), (5, "u", "x\x00\r\n\r\ny")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    records = {r.page_id: r for r in web_archives.read_packages(spark, web_archives.write_packages(table)).collect()}
    assert {i: r.refers_to for i, r in records.items()} == {1: 2, 2: None, 3: 4, 4: None, 5: None}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        record = records[page_id]
        assert record.payload_digest == web_archives.payload_digest(payload) and record.payload_bytes == len(payload)
        assert record.payload is None if record.refers_to else bytes(record.payload) == payload


def test_directory_reads_zip64_fields():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as target:
        with target.open("one", "w", force_zip64=True) as member:
            member.write(b"first")
        target.writestr("packed", b"second" * 9, zipfile.ZIP_DEFLATED)
    members = web_archives.directory(out)
    assert list(members) == ["one"]
    start, size = members["one"]
    assert out.getvalue()[start : start + size] == b"first"
    with pytest.raises(ValueError, match="not a ZIP"):
        web_archives.directory(io.BytesIO(b"plain text"))


def test_quality_and_toxicity_on_held_out_texts(spark):
    texts, labels = [], []
    for i in range(600):
        good, toxic = i % 4 > 0, i % 5 == 0
        words = _prose(i, 60)
        text = " ".join(words if good else [f"{w.upper()}!!" for w in words[:6]] * 10)
        texts.append((i, f"{text} nastyword" if toxic else text, "x"))
        if i % 3:
            labels.append((i, int(good), int(toxic)))
    texts += [(9000, None, "x"), (9001, "", "x"), (None, "some text", "x")]
    docs = spark.createDataFrame(texts, DOCS)
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    quality = {r.doc_id: r for r in quality_scores(docs, known).collect()}
    toxicity = {r.doc_id: r for r in toxicity_scores(docs, known).collect()}
    assert len(quality) == len(toxicity) == len(texts)
    held = [i for i in range(600) if quality[i].held_out]
    assert np.mean([(quality[i].score >= 0.3) == (i % 4 > 0) for i in held]) > 0.95
    held = [i for i in range(600) if toxicity[i].held_out]
    assert np.mean([(toxicity[i].score >= 0.7) == (i % 5 == 0) for i in held]) > 0.95
    assert {r.score for r in toxicity_scores(docs, known.limit(0)).collect()} == {0.0}
    assert {r.score for r in quality_scores(docs, known.limit(0)).collect()} == {0.5}


def test_secrets_are_found_and_masked(spark):
    # Made-up credentials.
    rng = np.random.default_rng(4)
    keys = ["".join(rng.choice(list("0123456789abcdef"), 40)) for _ in range(60)]
    rows = [(i, f'{" ".join(_prose(i, 20))} token = "{k}" andthenthelongword 1234567890123456', "x") for i, k in enumerate(keys)]
    rows += [(100, None, "x"), (101, "", "x"), (None, rows[0][1], "x")]
    docs = spark.createDataFrame(rows, DOCS)
    found = find_secrets(docs)
    assert {(r.doc_id, r.value) for r in found.where("is_secret").collect()} == {*enumerate(keys), (None, keys[0])}
    masked = mask_secrets(docs, found)
    assert masked.columns == docs.columns and masked.count() == len(rows)
    assert masked.where(F.col("text").rlike("[0-9a-f]{40}")).count() == 0
    assert find_secrets(docs.limit(0)).count() == 0


def test_host_and_markup_decide_where_words_do_not(spark):
    texts = [("en", "the cat and the dog of the house"), ("fr", "le chat et le chien de la maison")] * 20
    known = spark.createDataFrame(texts, "lang string, text string")
    pages = [(i, "http://www.maison.fr/a", "<html lang='fr'><p>le chat et le chien</p>") for i in range(30)]
    pages += [(i, "http://house.com/b", '<html lang="en"><b>the cat and the dog</b>') for i in range(30, 60)]
    pages += [(60, "http://www.maison.fr/x", "<html lang=fr>123"), (61, "http://house.com/", None), (62, None, "the dog and the cat")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r.language for r in page_languages(table, known).collect()}
    assert [found[i] for i in (0, 30, 60, 61, 62)] == ["fr", "en", "fr", "en", "en"] and len(found) == 63
    assert page_languages(table, known.limit(0)).count() == 63


def test_bounded_samples_have_the_smallest_hashes(spark):
    table = spark.range(5000).withColumn("hash", F.xxhash64("id"))
    want = sorted(r.hash for r in table.collect())
    for rows in (100, 4000, 9000):
        assert sorted(r.hash for r in bounded(table, rows, "id").collect()) == want[:rows]
    assert bounded(table.limit(0), 5, "id").count() == 0
