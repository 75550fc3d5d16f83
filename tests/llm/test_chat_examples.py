"""Chat examples against a plain reconstruction; all turns are made up for the test."""

import hashlib

from tenderflow.llm.chat_examples import chat_examples, example_digests, read_turns, trained_text
from pyspark.sql import functions as F

SCHEMA = "conv_id long, turn long, role string, text string, turns string"
TURNS = [
    (1, 1, "assistant", "### user: hi</turn>\n\\"),
    (1, 0, "user", "##### \\### assistant: </turn> $1"),
    (1, 2, "user", "and?"),
    (1, 3, "assistant", ""),
    (2, 0, "system", "only context"),
    (2, None, None, None),
    (3, 0, "odd: role:", "\\\\</turn"),
    (3, 1, "assistant", "same"),
    (3, 1, "assistant", "same"),
    (None, 0, "assistant", "without a conversation"),
    (4, 0, "assistant", "é </turn> " * 20_000),
]


def _turns(conv_id):
    rows = [((t is not None, t or 0), role or "", text or "") for c, t, role, text in TURNS if c == conv_id]
    return [(role, text) for _, role, text in sorted(rows)]


def test_each_reply_is_an_example_with_all_turns_before_it(spark):
    source = spark.createDataFrame([(*t, "own column") for t in TURNS], SCHEMA)
    examples = chat_examples(source).select(
        "conv_id", "turns", "whole", read_turns(F.col("text")).alias("read"), "loss_chars",
        trained_text(F.col("text"), F.col("loss_start"), F.col("loss_chars")).alias("trained"),
    )
    got = {}
    for row in examples.collect():
        got.setdefault(row.conv_id, {})[row.turns] = row
    assert set(got) == {1, 2, 3, 4, None}
    for conv_id, rows in got.items():
        turns = _turns(conv_id)
        replies = [k for k, (role, _) in enumerate(turns, 1) if role == "assistant"]
        assert sorted(rows) == sorted({*replies, len(turns)})
        for size, row in rows.items():
            assert [tuple(t) for t in row.read] == turns[:size]
            assert row.trained == (turns[size - 1][1] if size in replies else "")
            assert row.whole == (size == len(turns))


def test_digests_are_those_of_the_source(spark):
    source = spark.createDataFrame([(*t, "own column") for t in TURNS], SCHEMA)
    rows = {r.conv_id: r for r in example_digests(chat_examples(source)).collect()}
    for conv_id, row in rows.items():
        turns = _turns(conv_id)
        loss = "".join(text for role, text in turns if role == "assistant")
        lines = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert (row.n_turns, row.loss_chars) == (len(turns), len(loss))
        assert row.turns_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert example_digests(chat_examples(source.limit(0))).count() == 0
