"""The daily run as DataFrame plans: opportunities, unique contacts and their reductions.

Every function here takes the landed notices (nested, with the landing
envelope) and a run date, and returns a lazy DataFrame. A run on date ``d``
loads posting day ``d - 1``; functions that take a day range load every day
in it at once, each day still reduced on its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderflow.functions.dates import batch_day_of
from tenderflow.operators.skew import DEFAULT_ROWS_PER_TASK, fanout_buckets, salted_join
from tenderflow.plans import notices as nm
from tenderflow.schemas import CONTACT_COLUMNS, OPPORTUNITY_COLUMNS


def frames_for_run(
    notices: DataFrame, run_date: str | dt.date, null_keys_match: bool = False
) -> nm.NoticeFrames:
    day = batch_day_of(run_date)
    return nm.prepare(nm.keep_notices(notices, day, day), null_keys_match)


def frames_for_days(
    notices: DataFrame,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    null_keys_match: bool = False,
) -> nm.NoticeFrames:
    """Frames for every posting day in ``[start, end]`` (all days when both are None)."""
    return nm.prepare(nm.keep_notices(notices, start, end), null_keys_match)


def opportunities(
    notices: DataFrame,
    run_date: str | dt.date,
    null_keys_match: bool = False,
    rows_per_task: int | None = DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """Yesterday's opportunity table: 27 columns, one row per notice x primary x secondary."""
    frames = frames_for_run(notices, run_date, null_keys_match)
    return nm.opportunity_table(nm.opportunity_rows(frames, rows_per_task))


def unique_contacts(
    notices: DataFrame, run_date: str | dt.date, null_keys_match: bool = False
) -> DataFrame:
    """One row per exact primary e-mail among yesterday's opportunities."""
    frames = frames_for_run(notices, run_date, null_keys_match)
    return nm.unique_contact_rows(frames).select(*CONTACT_COLUMNS)


def dedup_first(notices: DataFrame, run_date: str | dt.date) -> DataFrame:
    """The whole first opportunity row of each primary e-mail of the day."""
    frames = frames_for_run(notices, run_date)
    return nm.first_rows_by_email(frames).select(*OPPORTUNITY_COLUMNS)


def join_primary(notices: DataFrame, run_date: str | dt.date) -> DataFrame:
    """Pairs of a kept notice and a valid primary mention of its group (ids only)."""
    frames = frames_for_run(notices, run_date)
    buckets = fanout_buckets(frames.hot_groups(), nm.GROUP, "n_notices", "n_primary", "inner")
    pairs = salted_join(
        frames.notices.select(*nm.GROUP, "_nord", "notice_id"),
        frames.primaries.select(*nm.GROUP, "_pord", "primary_notice_id", "primary_contact_pos"),
        nm.GROUP,
        "inner",
        buckets,
        ["_nord"],
        ["_pord"],
    )
    return pairs.select("notice_id", "primary_notice_id", "primary_contact_pos")


def join_secondary(notices: DataFrame, run_date: str | dt.date) -> DataFrame:
    """Each notice-primary pair extended by every valid secondary of its group, or none."""
    frames = frames_for_run(notices, run_date)
    rows = nm.opportunity_rows(frames)
    return rows.select(
        "notice_id",
        "primary_notice_id",
        "primary_contact_pos",
        "secondary_notice_id",
        "secondary_contact_pos",
    )


def union_batches(notices: DataFrame) -> DataFrame:
    """The opportunity rows of every posting day and type, tagged with the type rank.

    One plan covers all days and types: the batch is part of every join key,
    so stacking per-type results is implicit.
    """
    frames = frames_for_days(notices)
    rows = nm.opportunity_rows(frames)
    return rows.select(
        "batch_day",
        "ptype",
        F.col("_rank").alias("type_rank"),
        "solicitationNumber",
        "primary_email",
        "secondary_email",
    )


def load_counts(notices: DataFrame, run_date: str | dt.date) -> DataFrame:
    """Rows a day's run sends: unique contacts, and opportunities with duplicates.

    Every valid primary mention stands in a kept notice, so its address is sent.
    The opportunity count is the sum of ``n_notices * n_primary * max(n_secondary, 1)``
    over the day's groups, so it is known without producing the rows.
    """
    frames = frames_for_run(notices, run_date)
    addresses = frames.primaries.select("batch_day", "primary_email").distinct()
    contacts = addresses.agg(F.count(F.lit(1)).alias("rows_sent"))
    opps = frames.stats.agg(F.coalesce(F.sum("n_rows"), F.lit(0)).cast("long").alias("rows_sent"))
    return contacts.select(F.lit("contacts").alias("dataset"), "rows_sent").unionByName(
        opps.select(F.lit("opportunities").alias("dataset"), "rows_sent")
    )
