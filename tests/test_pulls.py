"""Whole pulls of the paged feed: retries, last pages, gaps and bad answers.

All pulls and replies are made up for the test.
"""

import datetime as dt
import itertools
import json

import pytest

from tenderflow.schemas import FEED_PULLS, FEED_REPLIES
from tenderflow.sources import pulls

DAY = dt.date(2026, 11, 3)
START = dt.datetime(2026, 11, 4, 2)
BUSY = (503, '{"error": "busy"}')


def _page(*titles):
    return 200, json.dumps({"opportunitiesData": [t if t is None else {"title": t} for t in titles]})


FULL, SHORT, EMPTY = _page("a", "b"), _page("z"), _page()

# The answers to each page in order of time, and what the pull gives: titles by page, or the failed page and why.
CASES = {
    "a short page ends it": ({0: [FULL], 1: [SHORT], 2: [_page("later")]}, [(0, 0, "a"), (0, 1, "b"), (1, 0, "z")]),
    "an empty page after a full one": ({0: [FULL], 1: [EMPTY]}, [(0, 0, "a"), (0, 1, "b")]),
    "an empty day": ({0: [EMPTY]}, []),
    "bad pages after the last don't matter": ({0: [SHORT], 1: [(200, "{")], 3: [BUSY]}, [(0, 0, "z")]),
    "five busy answers": ({0: [BUSY, (502, None), (504, ""), BUSY, BUSY, SHORT]}, [(0, 0, "z")]),
    "six busy answers": ({0: [FULL], 1: [BUSY] * 6 + [SHORT]}, (1, "error_status")),
    "only busy answers": ({0: [BUSY, BUSY]}, (0, "error_status")),
    "another error isn't retried": ({0: [(429, "{}"), SHORT]}, (0, "error_status")),
    "a broken answer decides": ({0: [FULL], 1: [BUSY, (200, '{"opportunitiesData": ['), SHORT]}, (1, "malformed")),
    "no notice array": ({0: [(200, "{}")]}, (0, "no_data")),
    "the first good answer counts": ({0: [_page("first"), FULL]}, [(0, 0, "first")]),
    "no answer at all": ({}, (0, "unanswered")),
    "a page left out": ({0: [FULL], 2: [SHORT]}, (1, "unanswered")),
    "the first page left out": ({1: [SHORT]}, (0, "unanswered")),
    "no short page": ({0: [FULL], 1: [FULL]}, (2, "unanswered")),
    "the first of several faults": ({0: [FULL], 1: [(200, "[]")], 3: [(500, None)]}, (1, "malformed")),
    "more than the limit": ({0: [_page("a", "b", "c")], 1: [EMPTY]}, [(0, 0, "a"), (0, 1, "b"), (0, 2, "c")]),
    "elements that are no objects": ({0: [_page(None)]}, [(0, 0, None)]),
}


@pytest.fixture(scope="module")
def outcome(spark):
    """All cases at once, as pulls of the same day and type; ids run against time."""
    ids = itertools.count(10_000, -1)
    asked, replies = [], [(1, -5, 0, START, *FULL)]
    for pull_id, (answers, _) in enumerate(CASES.values()):
        asked.append((pull_id, DAY, "o", 2, START))
        for page_no, row in answers.items():
            for k, (status, body) in enumerate(row):
                replies.append((next(ids), pull_id, page_no, START + dt.timedelta(seconds=k), status, body))
    replies = spark.createDataFrame(replies, FEED_REPLIES).repartition(5)
    decided = pulls.deciding_replies(replies)
    ends = pulls.pull_ends(spark.createDataFrame(asked, FEED_PULLS), decided)
    found = {pull_id: [] for pull_id in range(len(CASES))}
    for r in pulls.pulled_notices(replies, decided, ends).collect():
        assert (r.batch_day, r.ptype) == (DAY, "o")
        found[r.pull_id].append((r.page_no, r.page_pos, r.title))
    failed = {r.pull_id: (r.page_no, r.verdict) for r in pulls.failed_pulls(ends).collect()}
    assert not any(found[pull_id] for pull_id in failed)
    return {name: failed.get(k, sorted(found[k], key=lambda r: r[:2])) for k, name in enumerate(CASES)}


@pytest.mark.parametrize("name", CASES)
def test_a_pull_counts_as_a_whole_or_not_at_all(outcome, name):
    assert outcome[name] == CASES[name][1]


def test_replies_of_the_same_time_count_by_id(spark):
    rows = [(2, 1, 0, START, 200, FULL[1]), (1, 1, 0, START, 200, SHORT[1])]
    assert [r.reply_id for r in pulls.deciding_replies(spark.createDataFrame(rows, FEED_REPLIES)).collect()] == [1]


def test_no_pulls_and_no_replies(spark):
    replies = spark.createDataFrame([], FEED_REPLIES)
    decided = pulls.deciding_replies(replies)
    ends = pulls.pull_ends(spark.createDataFrame([], FEED_PULLS), decided)
    assert ends.count() == pulls.pulled_notices(replies, decided, ends).count() == 0


def test_only_the_first_replies_of_a_page_are_shuffled(spark):
    plan = pulls.deciding_replies(spark.createDataFrame([], FEED_REPLIES))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") == 2
