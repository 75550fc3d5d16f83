"""Care of the two targets: what they should hold, what differs, and how to mend it.

Uploads are never confirmed, updates replace whole rows, and no load removes
anything. So these plans work out from the landed notices what a complete
sequence of daily loads leaves in each target. They compare it with the snapshots
given, prepare the records to send again, log what each day changed, complete
contacts from earlier days and retire closed opportunities.

A target's rows are compared by record: contacts by lower-cased address,
opportunities by exact number. Each record is one row on both sides of a join, so
no key is hot there.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderflow.functions.dates import as_date
from tenderflow.functions.text import email_key
from tenderflow.operators import upsert
from tenderflow.operators.reshape import type_rank
from tenderflow.plans import notices as nm
from tenderflow.plans.daily import frames_for_days
from tenderflow.plans.sync import contact_batch, opportunity_batch
from tenderflow.schemas import CONTACT_COLUMNS, OPPORTUNITY_STORED_COLUMNS, REQUESTED_PTYPES

TO_REPAIR = ("missing", "outdated", "differs")

# Contact columns that describe one thing and are only ever copied together.
CONTACT_GROUPS = (
    ("FirstName", "LastName"),
    ("BusinessPhone",),
    ("Title",),
    ("ZiporPostalCode", "City", "StateorProvince"),
    ("department", "subTier"),
)


def compare_snapshots(expected: DataFrame, given: DataFrame, given_key: Column, columns: Sequence[str]) -> DataFrame:
    """One row per record of either side, with a status and the expected row.

    ``expected`` has one row for each ``_key``; rows of ``given`` without a key are
    ignored. The status is the first of these that holds: ``unexplained`` (not
    expected), ``missing`` (not given), ``ambiguous`` (given more than once), ``match``,
    ``outdated`` or ``newer`` (by the day it was loaded) and ``differs``.
    """
    row = F.struct(*columns)
    held = (
        given.select(given_key.alias(upsert.KEY), "loaded_day", row.alias("_given"))
        .where(F.col(upsert.KEY).isNotNull())
        .groupBy(upsert.KEY)
        .agg(F.count("*").alias("n_target"), F.max(F.struct("loaded_day", "_given")).alias("_held"))
    )
    wanted = expected.select(upsert.KEY, F.col("loaded_day").alias("expected_day"), row.alias("expected"))
    both = wanted.join(held, upsert.KEY, "full")
    held_day = F.col("_held.loaded_day")
    status = (
        F.when(F.col("expected").isNull(), "unexplained")
        .when(F.col("n_target").isNull(), "missing")
        .when(F.col("n_target") > 1, "ambiguous")
        .when(F.col("expected").eqNullSafe(F.col("_held._given")), "match")
        .when(held_day < F.col("expected_day"), "outdated")
        .when(held_day > F.col("expected_day"), "newer")
        .otherwise("differs")
    )
    return both.select(
        F.col(upsert.KEY).alias("record_key"),
        F.coalesce("n_target", F.lit(0)).cast("long").alias("n_target"),
        "expected_day",
        status.alias("status"),
        "expected",
    )


def reconciled_targets(notices: DataFrame, contacts: DataFrame, opportunities: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both targets compared with what loading every day of the notices into empty ones leaves."""
    frames = frames_for_days(notices)
    return (
        compare_snapshots(
            upsert.reduce_contact_batch(contact_batch(frames)), contacts, email_key("EmailAddress"), CONTACT_COLUMNS
        ),
        compare_snapshots(
            upsert.reduce_opportunity_batch(opportunity_batch(frames)),
            opportunities,
            F.col("solicitationNumber"),
            OPPORTUNITY_STORED_COLUMNS,
        ),
    )


def target_reconciliation(notices: DataFrame, contacts: DataFrame, opportunities: DataFrame) -> DataFrame:
    """The status of every record that either target holds or should hold."""
    parts = zip(("contacts", "opportunities"), reconciled_targets(notices, contacts, opportunities), strict=True)
    both = [rows.drop("expected").withColumn("dataset", F.lit(name)) for name, rows in parts]
    return both[0].union(both[1]).select("dataset", "record_key", "n_target", "expected_day", "status")


def repairs(compared: DataFrame) -> DataFrame:
    """The records to send again, as they should be: ``record_key``, ``loaded_day`` and ``expected``."""
    wrong = compared.where(F.col("status").isin(*TO_REPAIR))
    return wrong.select("record_key", F.col("expected_day").alias("loaded_day"), "expected")


# --------------------------------------------------------------------------
# What each day loads
# --------------------------------------------------------------------------


def _contacts_by_day(notices: DataFrame) -> DataFrame:
    """The row that each day's load writes for each address."""
    rows = nm.unique_contact_rows(frames_for_days(notices)).withColumn(upsert.KEY, email_key("EmailAddress"))
    last = rows.groupBy(upsert.KEY, "batch_day").agg(F.max(F.struct("_ord", *CONTACT_COLUMNS)).alias("_r"))
    return last.select(upsert.KEY, "batch_day", *[F.col(f"_r.{c}").alias(c) for c in CONTACT_COLUMNS])


def _changes(by_day: DataFrame, dataset: str, columns: Sequence[str]) -> DataFrame:
    days = Window.partitionBy(upsert.KEY).orderBy("batch_day")
    rows = by_day.select(upsert.KEY, "batch_day", F.struct(*columns).alias("_new"))
    rows = rows.withColumn("_old", F.lag("_new").over(days)).where("_old is not null")
    pairs = [
        F.struct(F.lit(c).alias("column_name"), F.col("_old")[c].alias("old_value"), F.col("_new")[c].alias("new_value"))
        for c in columns
    ]
    changed = F.filter(F.array(*pairs), lambda p: ~p["old_value"].eqNullSafe(p["new_value"]))
    return rows.select(
        F.lit(dataset).alias("dataset"), F.col(upsert.KEY).alias("record_key"), F.col("batch_day").alias("changed_day"), F.inline(changed)
    )


def target_change_log(notices: DataFrame) -> DataFrame:
    """Every value that a day's load changed in a record of either target, null being a value.

    A record has one row for each posting day, so its history is as long as there are days.
    """
    opportunities = nm.last_rows_by_number(frames_for_days(notices)).withColumn(upsert.KEY, F.col("solicitationNumber"))
    contacts = _changes(_contacts_by_day(notices), "contacts", CONTACT_COLUMNS)
    return contacts.union(_changes(opportunities, "opportunities", OPPORTUNITY_STORED_COLUMNS))


def contact_gap_fill(notices: DataFrame) -> DataFrame:
    """Every contact as on its latest day, with what that day left out taken from earlier ones.

    Columns that belong together come from the same day: the latest on which any of
    them was given. An empty text counts as given.
    """
    latest = [F.max(F.struct("batch_day", "EmailAddress")).alias("_latest")]
    for k, group in enumerate(CONTACT_GROUPS):
        given = F.coalesce(*group).isNotNull()
        latest.append(F.max(F.when(given, F.struct("batch_day", *group))).alias(f"_g{k}"))
    rows = _contacts_by_day(notices).groupBy(upsert.KEY).agg(*latest)
    filled = {c: F.col(f"_g{k}")[c] for k, group in enumerate(CONTACT_GROUPS) for c in group}
    filled["EmailAddress"] = F.col("_latest.EmailAddress")
    return rows.select(*[filled[c].alias(c) for c in CONTACT_COLUMNS], F.col("_latest.batch_day").alias("last_day"))


# --------------------------------------------------------------------------
# Closed opportunities
# --------------------------------------------------------------------------


def closing_reasons(opportunities: DataFrame, notices: DataFrame, run_date: str | dt.date) -> DataFrame:
    """Every opportunity with the ``reason`` why it is over on a date, or null if it is open.

    ``expired``: the archive date, a calendar date written yyyy-mm-dd, has come.
    ``withdrawn``: the last notice of the number posted before the date is marked
    inactive, and is not older than the row.
    """
    today = F.lit(as_date(run_date))
    posted = notices.where(F.col("ptype").isin(*REQUESTED_PTYPES) & (F.col("batch_day") < today))
    place = F.struct("batch_day", type_rank("ptype"), "page_no", "page_pos", "notice_id")
    last = (
        posted.where(F.col("solicitationNumber").isNotNull())
        .groupBy("solicitationNumber")
        .agg(F.max(F.struct(place.alias("place"), "active")).alias("_last"))
    )
    archived = F.when(F.col("archiveDate").rlike(r"\A\d{4}-\d{2}-\d{2}\z"), F.try_to_date("archiveDate", "yyyy-MM-dd"))
    withdrawn = (F.col("_last.active") == "No") & (F.col("_last.place.batch_day") >= F.col("loaded_day"))
    reason = F.when(archived <= today, "expired").when(withdrawn, "withdrawn")
    rows = opportunities.join(last, "solicitationNumber", "left")
    return rows.select(*[opportunities[c] for c in opportunities.columns], reason.alias("reason"))
