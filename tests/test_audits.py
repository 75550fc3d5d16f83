"""Audits and repairs of the targets, by hand-worked cases.

All notices, people and addresses are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tenderflow.operators import upsert
from tenderflow.plans import audits, sync
from tenderflow.plans.daily import frames_for_days
from tenderflow.schemas import NOTICES, TARGET_CONTACTS, TARGET_OPPORTUNITIES


def _day(n):
    return dt.date(2026, 11, n)


def _notices(spark, *rows):
    """Notices from (day, number, title, contacts), a contact being (email, name, phone)."""
    made = []
    for k, (day, number, title, contacts, *more) in enumerate(rows):
        notice = dict.fromkeys(NOTICES.fieldNames())
        notice |= {"notice_id": k, "batch_day": _day(day), "ptype": "o", "page_no": 0, "page_pos": k, "active": "Yes"}
        notice |= {"solicitationNumber": number, "title": title, "landed_at": dt.datetime(2026, 12, 1)}
        notice["pointOfContact"] = [("primary", email, phone, None, name) for email, name, phone in contacts]
        made.append(tuple((notice | dict(*more)).values()))
    return spark.createDataFrame(made, NOTICES)


def _rows(spark, schema, *rows):
    """Rows of a target; columns not given are null."""
    empty = dict.fromkeys(schema.fieldNames())
    return spark.createDataFrame([tuple((empty | row).values()) for row in rows], schema)


@pytest.fixture(scope="module")
def notices(spark):
    return _notices(
        spark,
        (2, "N1", "one", [("Ann@x.gov", "Ann Lee", "1")]),
        (3, "N1", "one again", [("ann@x.gov", "Ann Lee", None)]),
        (3, "N2", "two", [("bob@x.gov", "Bob", "2")]),
        (4, "N3", "three", [("cy@x.gov", "Cy", "3")]),
        (4, "N4", "four", [("dee@x.gov", "Dee", "4")]),
        (5, "N5", "five", [("eve@x.gov", "Eve", "5")]),
    )


def _loaded(notices):
    frames = frames_for_days(notices)
    contacts = upsert.reduce_contact_batch(sync.contact_batch(frames))
    opportunities = upsert.reduce_opportunity_batch(sync.opportunity_batch(frames))
    return contacts.select(TARGET_CONTACTS.fieldNames()), opportunities.select(TARGET_OPPORTUNITIES.fieldNames())


def test_each_status_of_a_reconciliation(spark, notices):
    contacts, opportunities = _loaded(notices)
    by_name = {r.EmailAddress: r.asDict() for r in contacts.collect()}
    given = [
        by_name["ann@x.gov"],
        by_name["bob@x.gov"] | {"BusinessPhone": "old", "loaded_day": _day(2)},
        by_name["cy@x.gov"] | {"BusinessPhone": "new", "loaded_day": _day(20)},
        by_name["dee@x.gov"] | {"BusinessPhone": None},
        {"EmailAddress": "who@x.gov", "loaded_day": _day(1)},
        {"EmailAddress": "who@x.gov ", "loaded_day": _day(1)},
        {"EmailAddress": None, "loaded_day": _day(1)},
    ]
    given_contacts = _rows(spark, TARGET_CONTACTS, *given, given[0])
    numbers = opportunities.where("solicitationNumber != 'N2'").withColumn(
        "loaded_day", F.when(F.col("solicitationNumber") == "N1", F.lit(_day(1))).otherwise(F.col("loaded_day"))
    )
    report = audits.target_reconciliation(notices, given_contacts, numbers).collect()
    assert {(r.dataset, r.record_key): (r.n_target, r.expected_day, r.status) for r in report} == {
        ("contacts", "ann@x.gov"): (2, _day(3), "ambiguous"),
        ("contacts", "bob@x.gov"): (1, _day(3), "outdated"),
        ("contacts", "cy@x.gov"): (1, _day(4), "newer"),
        ("contacts", "dee@x.gov"): (1, _day(4), "differs"),
        ("contacts", "eve@x.gov"): (0, _day(5), "missing"),
        ("contacts", "who@x.gov"): (1, None, "unexplained"),
        ("contacts", "who@x.gov "): (1, None, "unexplained"),
        # The day of the load alone makes no difference.
        ("opportunities", "N1"): (1, _day(3), "match"),
        ("opportunities", "N2"): (0, _day(3), "missing"),
        ("opportunities", "N3"): (1, _day(4), "match"),
        ("opportunities", "N4"): (1, _day(4), "match"),
        ("opportunities", "N5"): (1, _day(5), "match"),
    }

    compared, _ = audits.reconciled_targets(notices, given_contacts, numbers)
    sent = audits.repairs(compared).select("record_key", "loaded_day", "expected.*").withColumn("_ord", F.lit(0))
    assert {r.record_key for r in sent.collect()} == {"bob@x.gov", "dee@x.gov", "eve@x.gov"}
    mended = upsert.upsert_contacts(given_contacts, sent)
    again, _ = audits.reconciled_targets(notices, mended, numbers)
    assert audits.repairs(again).count() == 0


def test_changes_and_gaps_of_records(spark, notices):
    log = {(r.dataset, r.record_key, r.changed_day, r.column_name): (r.old_value, r.new_value) for r in audits.target_change_log(notices).collect()}
    assert log == {
        ("contacts", "ann@x.gov", _day(3), "EmailAddress"): ("Ann@x.gov", "ann@x.gov"),
        ("contacts", "ann@x.gov", _day(3), "BusinessPhone"): ("1", None),
        ("opportunities", "N1", _day(3), "title"): ("one", "one again"),
        ("opportunities", "N1", _day(3), "primary_email"): ("Ann@x.gov", "ann@x.gov"),
        ("opportunities", "N1", _day(3), "primary_phone"): ("1", None),
    }
    office = {"officeAddress": ("111", None, "VA"), "department": "D"}
    later = {"officeAddress": (None, "Town", None), "department": ""}
    rows = _notices(
        spark,
        (2, "N1", "", [("ann@x.gov", "Ann Lee", "1")], office),
        (3, "N1", "", [("ANN@x.gov", "Ann Poe", None)], later),
        (4, "N1", "", [("Ann@x.gov", None, None)]),
    )
    (filled,) = audits.contact_gap_fill(rows).collect()
    assert (filled.EmailAddress, filled.last_day, filled.BusinessPhone, filled.Title) == ("Ann@x.gov", _day(4), "1", None)
    assert (filled.FirstName, filled.LastName) == ("Ann", "Poe")
    assert (filled.ZiporPostalCode, filled.City, filled.StateorProvince, filled.department) == (None, "Town", None, "")


def test_merged_contacts_are_updated_by_later_loads(spark, notices):
    contact = {"loaded_day": _day(1), "FirstName": "A"}
    given = _rows(
        spark,
        TARGET_CONTACTS,
        contact | {"EmailAddress": "ANN@x.gov", "loaded_day": _day(2), "City": "b"},
        contact | {"EmailAddress": "ANN@x.gov", "loaded_day": _day(2), "City": None},
        contact | {"EmailAddress": "ann@x.gov", "loaded_day": _day(2), "City": "a"},
        contact | {"EmailAddress": "Aaa@x.gov", "loaded_day": _day(1)},
        contact | {"EmailAddress": "aaa@x.gov", "FirstName": None},
        contact | {"EmailAddress": "ann@x.gov ", "City": "other"},
        *[contact | {"EmailAddress": e} for e in (None, None, "no address", "no address")],
    )
    merged = upsert.merge_same_contacts(given)
    rows = sorted(((r.EmailAddress, r.City, r.FirstName) for r in merged.collect()), key=repr)
    assert rows == sorted(
        [("ANN@x.gov", "b", "A"), ("Aaa@x.gov", None, "A"), ("ann@x.gov ", "other", "A"), *[(None, None, "A")] * 2, *[("no address", None, "A")] * 2],
        key=repr,
    )
    assert merged.columns == TARGET_CONTACTS.fieldNames()
    assert sorted(upsert.merge_same_contacts(merged).collect(), key=repr) == sorted(merged.collect(), key=repr)
    batch = sync.contact_batch(frames_for_days(notices))
    assert upsert.contact_rejects(upsert.contact_decisions(batch, given)).count() == 1
    assert upsert.contact_rejects(upsert.contact_decisions(batch, merged)).count() == 0


def test_one_digest_for_each_contact(spark):
    opportunity = {"loaded_day": _day(3), "primary_email": "Desk@x.gov", "title": "t"}
    opportunities = _rows(
        spark,
        TARGET_OPPORTUNITIES,
        opportunity | {"solicitationNumber": "b", "primary_email": "DESK@x.gov"},
        opportunity | {"solicitationNumber": "B", "title": None, "uiLink": "link"},
        opportunity | {"solicitationNumber": "other day", "loaded_day": _day(2)},
        opportunity | {"solicitationNumber": "c", "primary_email": "desk@x.gov "},
        opportunity | {"solicitationNumber": "no link", "primary_email": "nobody@x.gov"},
        opportunity | {"solicitationNumber": "no address", "primary_email": None},
    )
    contacts = _rows(spark, TARGET_CONTACTS, *[{"EmailAddress": e} for e in ("desk@x.gov", "Desk@X.gov", "desk@x.gov ")])
    result = sync.SyncResult(contacts, opportunities, None, "", "")
    digest = {r.linked_email: (r.n_opportunities, [tuple(o) for o in r.opportunities]) for r in sync.outreach_digest(result, _day(3)).collect()}
    assert digest == {"Desk@X.gov": (2, [("B", None, "link"), ("b", "t", None)]), "desk@x.gov ": (1, [("c", "t", None)])}


def test_reasons_to_close_an_opportunity(spark):
    def row(number, archive=None, day=5):
        return {"solicitationNumber": number, "archiveDate": archive, "loaded_day": _day(day)}

    opportunities = _rows(
        spark,
        TARGET_OPPORTUNITIES,
        row("over", "2026-11-19"),
        row("later", "2026-11-20"),
        row("no such day", "2026-02-30"),
        row("other form", "11/01/2026"),
        row("longer", "2026-11-01\n"),
        row("withdrawn"),
        row("back again"),
        row("loaded since", day=8),
        row("Case"),
        row("future"),
    )
    rows = [
        (7, "withdrawn", {"active": "Yes"}), (7, "withdrawn", {"active": "No"}),
        (7, "back again", {"active": "No"}), (8, "back again", {"active": None}),
        (7, "loaded since", {"active": "No"}), (7, "case", {"active": "No"}),
        (7, "over", {"active": "No"}), (19, "future", {"active": "No"}),
        (9, "withdrawn", {"active": "Yes", "ptype": "g"}),
    ]
    notices = _notices(spark, *[(day, number, "", [], more) for day, number, more in rows])
    closed = audits.closing_reasons(opportunities, notices, "2026-11-19")
    assert closed.count() == 10
    assert {r.solicitationNumber: r.reason for r in closed.where("reason is not null").collect()} == {
        "over": "expired", "withdrawn": "withdrawn",
    }


def test_the_salting_plan_keeps_buckets_small(spark, sf001):
    from tenderflow.plans.reports import batch_fanout_report, fanout_salting_plan
    from tenderflow.sources.tables import read_table

    table = read_table(spark, sf001, "notices")
    for size in (1, 3):
        plan = fanout_salting_plan(table, size).collect()
        assert len(plan) == batch_fanout_report(table).where(F.col("n_rows") > size).count() > 0
        assert all(r.n_rows / r.n_buckets <= size and r.n_buckets <= r.n_rows for r in plan)
