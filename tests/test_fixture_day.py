"""The hand-worked day: joins stay in a batch, fan out by value, and order decides "first"."""

from collections import Counter

from fixture_day import RUN_DATE, fixture_notices
from tenderflow.plans import daily


def _opps(spark, **kw):
    return daily.opportunities(fixture_notices(spark), RUN_DATE, **kw).collect()


def test_opportunity_rows_per_key(spark):
    rows = _opps(spark)
    assert len(rows) == 9
    per_key = Counter(r.solicitationNumber for r in rows)
    assert per_key == {"A1": 2, "A2": 1, "B1": 4, "C2": 2}


def test_roles_names_and_secondaries(spark):
    rows = _opps(spark)
    a1_r = [r for r in rows if r.solicitationNumber == "A1" and r.department == "D1"]
    assert len(a1_r) == 1
    assert (a1_r[0].primary_firstName, a1_r[0].primary_lastName) == ("Ann", "O'Neil")
    assert (a1_r[0].secondary_firstName, a1_r[0].secondary_lastName) == ("Bob", "Smith-Jones")
    a1_p = [r for r in rows if r.solicitationNumber == "A1" and r.department == "D5"]
    assert a1_p[0].secondary_email is None  # no secondary borrowed from another type
    a2 = [r for r in rows if r.solicitationNumber == "A2"][0]
    assert a2.secondary_email is None and a2.primary_lastName == "Cy"
    c2 = sorted(r.secondary_email for r in rows if r.solicitationNumber == "C2")
    assert c2 == ["s1@example.org", "s2@example.org"]


def test_null_keys_match_shares_contacts(spark):
    rows = _opps(spark, null_keys_match=True)
    assert len(rows) == 13
    assert sum(1 for r in rows if r.solicitationNumber is None) == 4


def test_unique_contacts_first_in_feed_order(spark):
    rows = {r.EmailAddress: r for r in daily.unique_contacts(fixture_notices(spark), RUN_DATE).collect()}
    assert set(rows) == {"ann@example.org", "cy@example.org", "eve@example.org", "ANN@EXAMPLE.ORG", "ivy@example.org"}
    assert (rows["ann@example.org"].FirstName, rows["ann@example.org"].LastName, rows["ann@example.org"].department) == ("Ann", "O'Neil", "D1")
    assert (rows["cy@example.org"].FirstName, rows["cy@example.org"].LastName) == ("Cy", "Cy")
    assert (rows["eve@example.org"].FirstName, rows["eve@example.org"].LastName) == ("Eve", "Adams")
    upper = rows["ANN@EXAMPLE.ORG"]
    assert (upper.FirstName, upper.LastName, upper.department) == ("Lee,", "Ann", "D6")
    assert rows["ivy@example.org"].FirstName is None and rows["ivy@example.org"].department == "D11"


def test_unique_contacts_with_null_keys(spark):
    rows = {r.EmailAddress: r for r in daily.unique_contacts(fixture_notices(spark), RUN_DATE, True).collect()}
    assert len(rows) == 7
    assert (rows["fay@example.org"].LastName, rows["fay@example.org"].department) == ("", "D8")
    assert rows["gus@example.org"].FirstName is None and rows["gus@example.org"].department == "D8"


def test_counts_without_fan_out(spark):
    counts = {r.dataset: r.rows_sent for r in daily.load_counts(fixture_notices(spark), RUN_DATE).collect()}
    assert counts == {"contacts": 5, "opportunities": 9}


def test_partitioning_does_not_change_results(spark):
    notices = fixture_notices(spark)
    base = sorted(map(tuple, daily.opportunities(notices, RUN_DATE).collect()), key=repr)
    spread = sorted(map(tuple, daily.opportunities(notices.repartition(7), RUN_DATE).collect()), key=repr)
    assert base == spread


def test_salted_plan_returns_the_same_rows(spark):
    notices = fixture_notices(spark)
    plain = sorted(map(tuple, daily.opportunities(notices, RUN_DATE, rows_per_task=None).collect()), key=repr)
    # A budget of one row per task makes every group hot, so every join is split.
    salted = sorted(map(tuple, daily.opportunities(notices, RUN_DATE, rows_per_task=1).collect()), key=repr)
    assert salted == plain and len(plain) == 9
