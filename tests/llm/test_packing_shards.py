"""Related documents meet in packed sequences, also when they fill many shards. All texts are made up."""

import os

import numpy as np

from tenderflow.llm import packing


def test_related_documents_share_sequences_across_many_shards(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_TOKENS", 1 << 14)
    rng = np.random.default_rng(8)
    syllables = ["ba", "ko", "mi", "tu", "re", "so", "la", "ne", "vi", "du"]
    names = ["".join(rng.choice(syllables, 4)) for _ in range(60 * 12)]
    common = "the of and to in is that for it as was with be by on not he his but at are this have from".split()
    rows = []
    for doc_id in rng.permutation(600).tolist():
        own = names[doc_id % 60 * 12 :][:12]
        rows.append((doc_id, " ".join([*rng.choice(common, 200), *rng.choice(own, 60)])))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    sequences = {}
    for p in packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).collect():
        sequences.setdefault(p.sequence_id, []).append(p.doc_id % 60)
    related = [max(map(topics.count, topics)) / len(topics) for topics in sequences.values() if len(topics) > 1]
    assert np.mean(related) > 0.5
