"""Keyed loads: upsert rules, idempotence, order independence, links and spec checks."""

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from fixture_day import RUN_DATE, fixture_notices
from tenderflow.operators import mapping, upsert
from tenderflow.plans import daily, sync
from tenderflow.schemas import FIELD_CATALOG, IMPORT_SPECS, TARGET_CONTACTS, TARGET_OPPORTUNITIES
from tenderflow.sources.snapshots import SnapshotStore
from tenderflow.sources.tables import read_table

DAY = RUN_DATE - dt.timedelta(days=1)


def _empty(spark, schema):
    return spark.createDataFrame([], schema)


def _frames(spark):
    return daily.frames_for_run(fixture_notices(spark), RUN_DATE)


def test_opportunities_into_empty_target(spark):
    new = upsert.upsert_opportunities(_empty(spark, TARGET_OPPORTUNITIES), sync.opportunity_batch(_frames(spark)))
    got = {r.solicitationNumber: r.department for r in new.collect()}
    assert got == {"A1": "D5", "A2": "D2", "B1": "D7", "C2": "D11"}


def test_contacts_into_empty_target(spark):
    new = upsert.upsert_contacts(_empty(spark, TARGET_CONTACTS), sync.contact_batch(_frames(spark)))
    emails = sorted(r.EmailAddress for r in new.collect())
    assert emails == ["ANN@EXAMPLE.ORG", "cy@example.org", "eve@example.org", "ivy@example.org"]


def test_links_resolve_case_insensitively(spark):
    frames = _frames(spark)
    contacts = upsert.upsert_contacts(_empty(spark, TARGET_CONTACTS), sync.contact_batch(frames))
    opps = upsert.upsert_opportunities(_empty(spark, TARGET_OPPORTUNITIES), sync.opportunity_batch(frames))
    linked = {r.solicitationNumber: r.linked_email for r in upsert.link_to_contacts(opps, contacts).collect()}
    assert None not in linked.values()
    assert linked["A1"] == linked["B1"] == "ANN@EXAMPLE.ORG"


def test_loading_twice_changes_nothing(spark):
    frames = _frames(spark)
    batch = sync.contact_batch(frames)
    first = upsert.upsert_contacts(_empty(spark, TARGET_CONTACTS), batch)
    first_rows = sorted(map(tuple, first.collect()), key=repr)
    second = upsert.upsert_contacts(spark.createDataFrame(first_rows, first.schema), batch)
    assert sorted(map(tuple, second.collect()), key=repr) == first_rows
    obatch = sync.opportunity_batch(frames)
    o1_df = upsert.upsert_opportunities(_empty(spark, TARGET_OPPORTUNITIES), obatch)
    o1 = sorted(map(tuple, o1_df.collect()), key=repr)
    o2 = upsert.upsert_opportunities(spark.createDataFrame(o1, o1_df.schema), obatch)
    assert sorted(map(tuple, o2.collect()), key=repr) == o1


def _target_row(sn, day, title="kept"):
    values = {c.name: None for c in TARGET_OPPORTUNITIES.fields}
    values.update(solicitationNumber=sn, title=title, loaded_day=day)
    return tuple(values[c.name] for c in TARGET_OPPORTUNITIES.fields)


def test_older_day_never_overwrites_newer(spark):
    newer = DAY + dt.timedelta(days=3)
    target = spark.createDataFrame([_target_row("A1", newer), _target_row("ZZ", DAY)], TARGET_OPPORTUNITIES)
    new = {r.solicitationNumber: r for r in upsert.upsert_opportunities(target, sync.opportunity_batch(_frames(spark))).collect()}
    assert new["A1"].title == "kept" and new["A1"].loaded_day == newer
    assert new["ZZ"].title == "kept"
    assert new["B1"].loaded_day == DAY


def test_update_replaces_whole_row_with_nulls(spark):
    older = DAY - dt.timedelta(days=1)
    target = spark.createDataFrame([_target_row("A2", older, title="old title")], TARGET_OPPORTUNITIES)
    new = {r.solicitationNumber: r for r in upsert.upsert_opportunities(target, sync.opportunity_batch(_frames(spark))).collect()}
    assert new["A2"].title is None and new["A2"].loaded_day == DAY


def test_multi_match_key_is_rejected(spark):
    rows = [
        ("Eve@Example.org", "Old", None, None, None, None, None, None, None, None, DAY),
        ("eve@example.org", "Older", None, None, None, None, None, None, None, None, DAY),
    ]
    target = spark.createDataFrame(rows, TARGET_CONTACTS)
    decisions = upsert.contact_decisions(sync.contact_batch(_frames(spark)), target)
    rejects = upsert.contact_rejects(decisions).collect()
    assert [(r.EmailAddress, r.n_matches) for r in rejects] == [("eve@example.org", 2)]
    new = upsert.apply_contact_decisions(target, decisions)
    kept = sorted(r.FirstName for r in new.collect() if r.EmailAddress.lower() == "eve@example.org")
    assert kept == ["Old", "Older"]


def test_catalog_first_id_wins_and_missing_name_fails(spark):
    specs = spark.createDataFrame(
        [(1, "s", "custom_object", 10, "k", "always", None, None, None, None, [("a", "x"), ("b", "y")])],
        IMPORT_SPECS,
    )
    catalog = spark.createDataFrame(
        [(10, "obj", dt.datetime(2020, 1, 1), [("1", "x"), ("2", "x"), ("3", "y")])],
        FIELD_CATALOG,
    )
    assert mapping.require_resolved(specs, catalog, 1) == {"a": "1", "b": "3"}
    short = spark.createDataFrame(
        [(10, "obj", dt.datetime(2020, 1, 1), [("1", "x"), ("3", "Y ")])],
        FIELD_CATALOG,
    )
    with pytest.raises(ValueError, match="lacks"):
        mapping.require_resolved(specs, short, 1)
    with pytest.raises(Exception, match="lacks field"):
        mapping.resolve_field_ids(specs, short, 1).collect()
    missing = mapping.catalog_missing_fields(specs, short).collect()
    assert [(r.target, r.near_miss) for r in missing] == [("y", "Y ")]


def test_sync_fails_before_any_write_when_spec_unresolved(spark, sf001, scratch):
    specs = read_table(spark, sf001, "import_specs").withColumn(
        "fields", F.array_union("fields", F.array(F.struct(F.lit("title").alias("source"), F.lit("nope").alias("target"))))
    )
    store = SnapshotStore(spark, f"{scratch}/store")
    with pytest.raises(ValueError, match="nope"):
        sync.daily_sync(
            read_table(spark, sf001, "notices"),
            read_table(spark, sf001, "target_contacts"),
            read_table(spark, sf001, "target_opportunities"),
            specs,
            read_table(spark, sf001, "field_catalog"),
            "2026-11-19",
            store,
        )
    assert store.current("contacts") is None and store.current("opportunities") is None


def test_backfill_in_one_pass_equals_day_by_day_in_any_order(spark, sf001, scratch):
    args = [read_table(spark, sf001, t) for t in ("notices", "target_contacts", "target_opportunities", "import_specs", "field_catalog")]
    one = sync.backfill_sync(*args, SnapshotStore(spark, f"{scratch}/one"))
    days = sorted(r.batch_day for r in args[0].select("batch_day").distinct().collect())
    shuffled = days[1::2] + days[::2][::-1]
    step = sync.backfill_day_by_day(*args, SnapshotStore(spark, f"{scratch}/step"), shuffled)
    for a, b in ((one.opportunities, step.opportunities), (one.contacts, step.contacts)):
        assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_daily_sync_reports_rows_sent(spark, sf001, scratch):
    args = [read_table(spark, sf001, t) for t in ("notices", "target_contacts", "target_opportunities", "import_specs", "field_catalog")]
    result = sync.daily_sync(*args, "2026-11-19", SnapshotStore(spark, f"{scratch}/store"))
    sent = {r.dataset: r.rows_sent for r in result.rows_sent.collect()}
    counts = {r.dataset: r.rows_sent for r in daily.load_counts(args[0], "2026-11-19").collect()}
    assert sent == counts
    empty = sync.daily_sync(*args, "2020-01-01", SnapshotStore(spark, f"{scratch}/empty"))
    assert {r.dataset: r.rows_sent for r in empty.rows_sent.collect()} == {"contacts": 0, "opportunities": 0}


def test_running_the_daily_sync_twice_equals_running_it_once(spark, sf001, scratch):
    notices, contacts, opps, specs, catalog = [
        read_table(spark, sf001, t) for t in ("notices", "target_contacts", "target_opportunities", "import_specs", "field_catalog")
    ]
    once = sync.daily_sync(notices, contacts, opps, specs, catalog, "2026-11-19", SnapshotStore(spark, f"{scratch}/a"))
    twice = sync.daily_sync(
        notices, once.contacts, once.opportunities, specs, catalog, "2026-11-19", SnapshotStore(spark, f"{scratch}/b")
    )
    for a, b in ((once.contacts, twice.contacts), (once.opportunities, twice.opportunities)):
        assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_results_do_not_depend_on_input_partitioning(spark, sf001):
    notices = read_table(spark, sf001, "notices")
    spread = notices.repartition(13)
    for build in (daily.unique_contacts, daily.dedup_first, daily.opportunities):
        a = sorted(map(tuple, build(notices, "2026-11-19").collect()), key=repr)
        b = sorted(map(tuple, build(spread, "2026-11-19").collect()), key=repr)
        assert a == b


def test_a_load_reads_the_target_opportunities_once(spark, scratch):
    row = {"solicitationNumber": "K1", "loaded_day": DAY}  # made up for the test
    kept = tuple(row.get(c) for c in TARGET_OPPORTUNITIES.names)
    spark.createDataFrame([kept], TARGET_OPPORTUNITIES).write.parquet(f"{scratch}/target")
    target = spark.read.schema(TARGET_OPPORTUNITIES).parquet(f"{scratch}/target")
    new = upsert.upsert_opportunities(target, sync.opportunity_batch(_frames(spark)))
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        new.explain("simple")
    assert plan.getvalue().count("FileScan parquet") == 1
    assert "K1" in {r.solicitationNumber for r in new.collect()}
