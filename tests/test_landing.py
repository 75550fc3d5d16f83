"""Landing of feed responses from a stream: any order of arrival, stops and bad responses.

All responses are made up for the test.
"""

import datetime as dt
import itertools
import json

import pytest

from tenderflow.plans import daily
from tenderflow.schemas import FEED_PAGES
from tenderflow.streaming import FeedLanding

DAY = dt.date(2026, 11, 3)


def _page(page_id, page_no, hour, titles, status=200, ptype="o"):
    body = titles if titles is None or isinstance(titles, str) else json.dumps(
        {"opportunitiesData": [t if t is None else {"title": t, "noticeId": "n", "resourceLinks": ["a", "b"]} for t in titles]}
    )
    return (page_id, DAY, ptype, page_no, dt.datetime(2026, 11, 4, hour), status, body)


RESPONSES = [
    _page(1, 0, 1, ["old", "older"]),
    _page(2, 0, 3, ["new", "new", None]),
    _page(3, 0, 5, '{"error": "busy"}', 503),
    _page(4, 1, 1, ["gone"]),
    _page(5, 1, 2, []),
    _page(6, 2, 1, "<html>", 200),
    _page(7, 2, 2, None, 429),
    _page(9, 3, 1, ["first"], ptype="g"),
    _page(8, 3, 1, ["same hour, smaller id"], ptype="g"),
]
LANDED = [(0, 0, "new"), (0, 1, "new"), (0, 2, None), (3, 0, "first")]


def _arrive(spark, folder, rows):
    spark.createDataFrame(rows, FEED_PAGES).coalesce(1).write.mode("append").parquet(folder)


def _landing(spark, scratch):
    return FeedLanding(spark, f"{scratch}/pages", f"{scratch}/landed", f"{scratch}/checkpoint", 1)


def _rows(landing):
    return sorted((r.page_no, r.page_pos, r.title) for r in landing.notices().collect())


@pytest.mark.parametrize("order", [1, -1, 0])
def test_the_latest_usable_response_counts_in_any_order(spark, scratch, order):
    rows = RESPONSES[::order] if order else RESPONSES[4:] + RESPONSES[:4]
    landing = _landing(spark, scratch)
    for part in itertools.batched(rows, 3):
        _arrive(spark, f"{scratch}/pages", part)
        landing.start().awaitTermination()
    assert _rows(landing) == LANDED
    notices = landing.notices()
    assert notices.select("notice_id").distinct().count() == len(LANDED)
    new = notices.where("title = 'new'").first()
    assert (new.landed_at, new.noticeId, new.resourceLinks) == (dt.datetime(2026, 11, 4, 3), "n", ["a", "b"])
    assert sorted((r.page_id, r.verdict) for r in landing.quarantine().collect()) == [
        (3, "error_status"), (6, "malformed"), (7, "error_status"),
    ]
    assert [(r.page_no, r.n_responses, r.last_verdict) for r in landing.unanswered().collect()] == [(2, 2, "error_status")]
    assert daily.opportunities(notices, "2026-11-04").count() == 0


def test_a_stopped_batch_is_repeated_without_copies(spark, scratch, monkeypatch):
    for part in itertools.batched(RESPONSES, 4):
        _arrive(spark, f"{scratch}/pages", part)
    add = FeedLanding._add

    def fail_before_the_last_table(self, rows, table, epoch, *by):
        if epoch == 1 and table == "responses":
            raise RuntimeError("stopped")
        add(self, rows, table, epoch, *by)

    monkeypatch.setattr(FeedLanding, "_add", fail_before_the_last_table)
    with pytest.raises(Exception, match="stopped"):
        _landing(spark, scratch).start().awaitTermination()
    first = _rows(_landing(spark, scratch))
    assert first != LANDED
    monkeypatch.undo()
    for _ in range(2):
        _landing(spark, scratch).start().awaitTermination()
        assert _rows(_landing(spark, scratch)) == LANDED
        assert _landing(spark, scratch).quarantine().count() == 3


def test_nothing_has_arrived(spark, scratch):
    landing = _landing(spark, scratch)
    assert landing.notices().count() == landing.unanswered().count() == 0
