"""Feed pages: the latest fetch is used, bad responses fail the run, paging is exact."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from fixture_day import RESPONSES, RUN_DATE, fixture_pages
from tenderflow.operators.filters import cap_per_batch
from tenderflow.plans import daily, sync
from tenderflow.sources import feed
from tenderflow.sources.tables import read_table


def _with_page(spark, pages, ptype, status, body, minute=59):
    extra = spark.createDataFrame(
        [(999, dt.date(2020, 12, 21), ptype, 0, dt.datetime(2020, 12, 22, 2, minute), status, body)], pages.schema
    )
    return pages.unionByName(extra)


def test_latest_fetch_wins(spark):
    pages = fixture_pages(spark)
    newer = json.dumps({"opportunitiesData": []})
    used = feed.notice_feed_scan(_with_page(spark, pages, "r", 200, newer))
    r = used.where(F.col("ptype") == "r").first()
    assert r.page_id == 999 and r.body == newer


@pytest.mark.parametrize(
    "status, body",
    [(503, '{"error": {"code": "UNAVAILABLE"}}'), (200, "<html>busy</html>"), (200, None),
     (200, '{"totalRecords": 3}'), (200, '{"opportunitiesData": null}'), (200, '{"opportunitiesData": [{"a": 1}')],
)
def test_bad_used_response_fails(spark, scratch, status, body):
    pages = _with_page(spark, fixture_pages(spark), "p", status, body)
    used = feed.notice_feed_scan(pages)
    with pytest.raises(Exception, match="bad feed response"):
        feed.response_unnest(used).collect()
    out = f"{scratch}/run"
    with pytest.raises(ValueError, match="bad feed responses"):
        sync.feed_json_sync(pages, RUN_DATE, out)
    assert not os.path.exists(out)


def test_empty_day_gives_empty_outputs_with_full_schemas(spark):
    empty = {p: {"opportunitiesData": []} for p in RESPONSES}
    decoded = feed.as_landed_notices(feed.response_unnest(feed.notice_feed_scan(fixture_pages(spark, empty))))
    opps = daily.opportunities(decoded, RUN_DATE)
    contacts = daily.unique_contacts(decoded, RUN_DATE)
    assert opps.count() == 0 and len(opps.columns) == 27
    assert contacts.count() == 0 and len(contacts.columns) == 10


def test_feed_sync_writes_contacts_then_opportunities(spark, scratch):
    out = f"{scratch}/run"
    sent = {r.dataset: r.rows_sent for r in sync.feed_json_sync(fixture_pages(spark), RUN_DATE, out).collect()}
    assert sent == {"contacts": 5, "opportunities": 9}
    lines = spark.read.text(f"{out}/contacts").collect()
    records = [json.loads(r.value) for r in lines]
    assert len(records) == 5 and all(len(rec) == 10 for rec in records)


def test_validation_verdicts(spark):
    pages = fixture_pages(spark)
    pages = _with_page(spark, pages, "k", 200, '{"opportunitiesData": "oops"}')
    verdicts = {r.page_id: r for r in feed.feed_page_validation(pages).collect()}
    assert verdicts[999].verdict == "no_data" and verdicts[999].blocking
    k_first = [r for pid, r in verdicts.items() if pid != 999 and r.verdict == "empty"]
    assert all(not r.blocking for r in k_first)


def test_unusable_responses_are_written_to_quarantine(spark, scratch):
    pages = _with_page(spark, fixture_pages(spark), "k", 503, None)
    verdicts = feed.feed_page_validation(pages)
    feed.quarantine_pages(verdicts, f"{scratch}/bad")
    want = {r.page_id for r in verdicts.collect() if r.verdict not in feed.USABLE_VERDICTS}
    written = spark.read.parquet(f"{scratch}/bad")
    assert written.columns == verdicts.columns
    assert 999 in want and sorted(r.page_id for r in written.collect()) == sorted(want)


def test_one_bad_element_leaves_its_neighbours(spark):
    # Made-up damage: a notice and a contact that are not objects.
    body = json.dumps(
        {"opportunitiesData": ["zzz", {"title": "b", "pointOfContact": [7, {"email": "a@b.gov"}, {"email": "c@d.gov"}]}, None]}
    )
    used = feed.notice_feed_scan(_with_page(spark, fixture_pages(spark), "k", 200, body)).where("ptype = 'k'")
    rows = {r.page_pos: r for r in feed.response_unnest(used).collect()}
    assert [rows[i].title for i in range(3)] == [None, "b", None]
    contacts = rows[1].pointOfContact
    assert [c and c.email for c in contacts] == [None, "a@b.gov", "c@d.gov"]


def test_values_stay_as_sent_and_texts_are_no_notices(spark):
    # Made-up damage: notices and contacts sent as JSON inside a text, and numbers of many forms.
    notice = r'{"title": 1.10, "naicsCode": 1e3, "office": "a \\\\\" 2.50, [3.0", "active": -0.0, "type": 12, "officeAddress": {"zipcode": 0.50}}'
    body = rf'{{"opportunitiesData": ["{{\"title\": \"x\"}}", {notice}, {{"pointOfContact": ["{{\"email\": \"a@b\"}}", {{"email": 1.0}}]}}]}}'
    used = feed.notice_feed_scan(_with_page(spark, fixture_pages(spark), "k", 200, body)).where("ptype = 'k'")
    text, sent, contacts = sorted(feed.response_unnest(used).collect(), key=lambda r: r.page_pos)
    assert text.title is None and text.pointOfContact is None
    assert [sent.title, sent.naicsCode, sent.office, sent.active, sent.type] == ["1.10", "1e3", 'a \\\\" 2.50, [3.0', "-0.0", "12"]
    assert sent.officeAddress.zipcode == "0.50"
    assert [c and c.email for c in contacts.pointOfContact] == [None, "1.0"]


@pytest.mark.parametrize(
    "body, verdict",
    [
        ('{"opportunitiesData": []} trailing', "malformed"),
        ('{"opportunitiesData": [{}]}{"opportunitiesData": [{}]}', "malformed"),
        ('{"opportunitiesData": [{}]}, {}', "malformed"),
        ('{"opportunitiesData": [{}]}\n', "ok"),
        ("{'opportunitiesData': []}", "malformed"),
        ('{"opportunitiesData": [{"a": 01.5}]}', "malformed"),
        ('[{"opportunitiesData": []}]', "malformed"),
        ('{"opportunitiesData": "[]"}', "no_data"),
        ('{"opportunitiesData": [1.5, "b"]}', "ok"),
    ],
)
def test_only_one_strict_json_object_is_a_page(spark, body, verdict):
    row = spark.createDataFrame([(200, body)], "status int, body string").select(feed.page_verdict().alias("v")).first()
    assert row.v == verdict


def test_open_ended_windows_keep_all_days_on_their_side(spark, sf001):
    from tenderflow.plans.notices import keep_notices

    notices = read_table(spark, sf001, "notices")
    days = {r.batch_day for r in notices.select("batch_day").distinct().collect()}
    middle = dt.date(2026, 11, 10)
    for window, want in (
        ({"start": middle}, {d for d in days if d >= middle}),
        ({"end": middle}, {d for d in days if d <= middle}),
    ):
        assert {r.batch_day for r in keep_notices(notices, **window).select("batch_day").distinct().collect()} == want


def test_gaps_of_a_huge_page_number(spark):
    from tenderflow.plans.reports import feed_gap_report

    day = dt.date(2026, 11, 2)
    rows = [(day, "o", p) for p in (0, 1, 3, 2_000_000_000)] + [(day, "k", 1), (day, "p", 0)]
    report = feed_gap_report(spark.createDataFrame(rows, "batch_day date, ptype string, page_no int")).collect()
    got = {r.ptype: (r.last_page, r.n_missing, r.first_missing) for r in report}
    assert got == {"o": (2_000_000_000, 1_999_999_997, 2), "k": (1, 1, 0), "p": (0, 0, None)}


def test_request_cap_keeps_first_thousand(spark):
    rows = [(i, dt.date(2026, 11, 2), "o", i // 1000, i % 1000) for i in range(2500)]
    df = spark.createDataFrame(rows, "notice_id long, batch_day date, ptype string, page_no int, page_pos int")
    capped = cap_per_batch(df, 1000)
    assert capped.count() == 1000
    assert capped.agg(F.max("notice_id")).first()[0] == 999


def test_refetch_conflicts_judges_the_latest_fetch(spark):
    from tenderflow.plans.reports import refetch_conflicts

    day = dt.date(2020, 12, 21)
    empty = json.dumps({"opportunitiesData": []})
    rows = [
        (1, day, "o", 0, dt.datetime(2020, 12, 22, 1), 200, empty),
        (2, day, "o", 0, dt.datetime(2020, 12, 22, 2), 200, json.dumps({"opportunitiesData": [{"title": "x"}]})),
        (3, day, "o", 0, dt.datetime(2020, 12, 22, 3), 503, '{"error": "busy"}'),
        (4, day, "k", 0, dt.datetime(2020, 12, 22, 1), 200, empty),
        (5, day, "k", 0, dt.datetime(2020, 12, 22, 1), 200, empty),
        (6, day, "a", 0, dt.datetime(2020, 12, 22, 1), 200, empty),
    ]
    pages = spark.createDataFrame(rows, fixture_pages(spark).schema)
    got = {r.ptype: (r.n_ok_fetches, r.n_distinct_bodies, r.latest_usable) for r in refetch_conflicts(pages).collect()}
    assert got == {"o": (2, 2, False), "k": (2, 1, True)}
