"""Monitoring and data-quality reports over the landed notices and the targets.

All of them are single aggregations (or an aggregation and a join with one
row per key), which Spark pre-aggregates on the map side, so a hot key costs
one row per task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderflow.functions.dates import utc_date, window_text
from tenderflow.functions.text import email_key, has_at_sign, is_role
from tenderflow.operators.filters import cap_per_batch, kept_notice
from tenderflow.operators.reshape import explode_contacts
from tenderflow.operators.skew import heavy_hitters
from tenderflow.plans import notices as nm
from tenderflow.plans.daily import frames_for_days, frames_for_run
from tenderflow.schemas import ALL_PTYPES, NOTICE_TEXT_FIELDS, ROLE_PRIMARY, ROLE_SECONDARY
from tenderflow.sources.feed import SLOT, USABLE_VERDICTS, page_verdict

REQUEST_LIMIT = 1000


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def _contacts(notices_col: str = "pointOfContact") -> Column:
    return F.coalesce(F.col(notices_col), F.array())


def notice_quality_report(notices: DataFrame) -> DataFrame:
    """Per posting day and type: missing keys, inactive notices, contact problems."""
    poc = _contacts()
    sn = F.col("solicitationNumber")
    valid_primary = F.exists(
        poc, lambda c: is_role(c.getField("type"), ROLE_PRIMARY) & has_at_sign(c.getField("email"))
    )
    invalid = F.size(F.filter(poc, lambda c: ~has_at_sign(c.getField("email"))))
    return notices.groupBy("batch_day", "ptype").agg(
        F.count(F.lit(1)).alias("n_notices"),
        _count_if(sn.isNull()).alias("n_null_key"),
        _count_if(sn.isNotNull() & sn.rlike(r"^\s*$")).alias("n_blank_key"),
        _count_if(~F.coalesce(F.col("active") == "Yes", F.lit(False))).alias("n_inactive"),
        _count_if(F.size(poc) == 0).alias("n_no_contacts"),
        _count_if(~valid_primary).alias("n_no_valid_primary"),
        F.sum(F.size(poc)).cast("long").alias("n_mentions"),
        F.sum(invalid).cast("long").alias("n_invalid_email"),
    )


def invalid_contact_mentions(notices: DataFrame) -> DataFrame:
    """Contact mentions that cannot feed a load, with the first failing reason."""
    mentions = explode_contacts(notices, carry=("notice_id",))
    email = F.col("email")
    reason = (
        F.when(email.isNull() | (email == ""), F.lit("no_email"))
        .when(~has_at_sign(email), F.lit("no_at"))
        .when(
            ~F.coalesce(F.col("type").isin(ROLE_PRIMARY, ROLE_SECONDARY), F.lit(False)),
            F.lit("bad_role"),
        )
    )
    return (
        mentions.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(F.col("notice_id"), F.col("contact_pos").cast("int"), "reason", "email", "type")
    )


def batch_fanout_report(notices: DataFrame) -> DataFrame:
    """Per batch and number: notices, valid contacts and the opportunity rows they yield."""
    return nm.group_counts(frames_for_days(notices))


def fanout_salting_plan(notices: DataFrame, bucket_rows: int) -> DataFrame:
    """The groups that the opportunity join splits, and into how many buckets.

    ``bucket_rows`` is the most joined rows that a bucket should make on average.
    """
    frames = frames_for_days(notices)
    groups = nm.group_counts(frames).where(F.col("n_rows") > bucket_rows)
    split = nm.opportunity_buckets(frames, bucket_rows).select(
        "batch_day", "ptype", nm.group_number().alias("solicitationNumber"), (F.col("_salt_a") * F.col("_salt_b")).alias("n_buckets")
    )
    keys = ["batch_day", "ptype", "solicitationNumber"]
    return groups.select(*keys, "n_rows").join(split, keys)


_PAYLOAD = (*NOTICE_TEXT_FIELDS, "uiLink", "officeAddress", "pointOfContact", "noticeId", "description", "resourceLinks")


def repeated_notice_report(notices: DataFrame) -> DataFrame:
    """Groups of notices delivered more than once within one day and type.

    Copies are equal in every payload column (nested values included, nulls
    equal). Two passes keep this exact without shuffling every payload:

    1. group by a 96-bit fingerprint of the payload (two independent hashes),
       which shuffles a few bytes per notice and finds every group of copies
       (plus, very rarely, rows that merely collide);
    2. group only the rows of fingerprints seen twice or more by their full
       payload, so a collision can never merge different notices.

    The candidate fingerprints are few when copies are rare, and adaptive
    execution then broadcasts them after measuring their size.
    """
    payload = [F.col(c) for c in _PAYLOAD]
    fingerprinted = notices.withColumns(
        {"_fp1": F.xxhash64(*payload), "_fp2": F.hash(*payload)}
    )
    keys = ["batch_day", "ptype", "_fp1", "_fp2"]
    candidates = (
        fingerprinted.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select(*keys)
    )
    return (
        fingerprinted.join(candidates, keys, "left_semi")
        .groupBy("batch_day", "ptype", *_PAYLOAD)
        .agg(
            F.count(F.lit(1)).alias("n_copies"),
            F.min(F.struct("page_no", "page_pos", "notice_id")).alias("_first"),
        )
        .where(F.col("n_copies") >= 2)
        .select(F.col("_first.notice_id").alias("first_notice_id"), "batch_day", "ptype", "n_copies")
    )


def refetch_conflicts(pages: DataFrame) -> DataFrame:
    """Page slots fetched successfully more than once, and whether the fetches differ.

    Bodies are judged and digested (SHA-256) where they are read, so the
    shuffles carry a verdict and 32 bytes per fetch however large the
    responses are. One aggregation does everything: the latest fetch's
    usability is a ``max`` over (fetched_at, page_id, usable).
    """
    fetches = pages.select(
        *SLOT,
        (F.col("status") == 200).alias("_ok"),
        F.when(F.col("status") == 200, F.sha2(F.col("body"), 256)).alias("_digest"),
        F.struct(
            "fetched_at", "page_id", page_verdict().isin(*USABLE_VERDICTS).alias("usable")
        ).alias("_order"),
    )
    return (
        fetches.groupBy(*SLOT)
        .agg(
            F.count(F.when(F.col("_ok"), F.lit(1))).alias("n_ok_fetches"),
            F.countDistinct("_digest").alias("n_distinct_bodies"),
            F.max("_order").alias("_latest"),
        )
        .where(F.col("n_ok_fetches") >= 2)
        .select(*SLOT, "n_ok_fetches", "n_distinct_bodies", F.col("_latest.usable").alias("latest_usable"))
    )


def late_arrival_report(notices: DataFrame) -> DataFrame:
    """Per posting day: notices, those landed after the next day, and the worst delay."""
    landed = utc_date("landed_at")
    return notices.groupBy("batch_day").agg(
        F.count(F.lit(1)).alias("n_notices"),
        _count_if(landed > F.date_add(F.col("batch_day"), 1)).alias("n_late"),
        F.max(F.datediff(landed, F.col("batch_day"))).cast("int").alias("max_delay_days"),
    )


def daily_volume_by_type(notices: DataFrame) -> DataFrame:
    """Kept notices and the opportunity rows they yield, per posting day and type."""
    kept = notices.where(kept_notice())
    groups = (
        kept.withColumn("_poc", _contacts())
        .groupBy("batch_day", "ptype", "solicitationNumber")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(
                F.size(F.filter("_poc", lambda c: (c.getField("type") == ROLE_PRIMARY) & has_at_sign(c.getField("email"))))
            ).alias("p"),
            F.sum(
                F.size(F.filter("_poc", lambda c: (c.getField("type") == ROLE_SECONDARY) & has_at_sign(c.getField("email"))))
            ).alias("s"),
        )
    )
    rows = F.when(
        F.col("solicitationNumber").isNotNull(),
        F.col("n") * F.col("p") * F.greatest(F.col("s"), F.lit(1)),
    ).otherwise(F.lit(0))
    return groups.groupBy("batch_day", "ptype").agg(
        F.sum("n").cast("long").alias("n_notices"), F.sum(rows).cast("long").alias("n_opportunities")
    )


def _valid_primary_mentions(notices: DataFrame) -> DataFrame:
    kept = notices.where(kept_notice())
    mentions = kept.select("batch_day", F.explode(_contacts()).alias("_c"))
    return mentions.where(
        (F.col("_c.type") == ROLE_PRIMARY) & has_at_sign(F.col("_c.email"))
    ).select("batch_day", email_key(F.col("_c.email")).alias("email_key"))


def contact_first_seen(notices: DataFrame) -> DataFrame:
    """Each primary address (case-insensitive) across days: first, last, days, mentions."""
    return _valid_primary_mentions(notices).groupBy("email_key").agg(
        F.min("batch_day").alias("first_day"),
        F.max("batch_day").alias("last_day"),
        F.countDistinct("batch_day").alias("n_days"),
        F.count(F.lit(1)).alias("n_mentions"),
    )


def solicitation_lifecycle(notices: DataFrame) -> DataFrame:
    """Each solicitation number's first and last day, notices and types (in rank order)."""
    order = F.array(*[F.lit(p) for p in ALL_PTYPES])
    agg = (
        notices.where(F.col("solicitationNumber").isNotNull())
        .groupBy("solicitationNumber")
        .agg(
            F.min("batch_day").alias("first_day"),
            F.max("batch_day").alias("last_day"),
            F.count(F.lit(1)).alias("n_notices"),
            F.collect_set("ptype").alias("_types"),
        )
    )
    known = F.filter(order, lambda p: F.array_contains(F.col("_types"), p))
    other = F.array_sort(F.array_except(F.col("_types"), order))
    return agg.select(
        "solicitationNumber", "first_day", "last_day", "n_notices", F.concat(known, other).alias("ptypes")
    )


def approx_distinct_contacts_daily(notices: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct primary addresses per posting day."""
    return _valid_primary_mentions(notices).groupBy("batch_day").agg(
        F.approx_count_distinct("email_key", rsd).cast("double").alias("est_distinct")
    )


def approx_top_fanout_keys(notices: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Solicitation numbers holding at least ``min_share`` of kept, numbered notices."""
    kept = notices.where(kept_notice() & F.col("solicitationNumber").isNotNull())
    hits = heavy_hitters(kept.select("solicitationNumber"), "solicitationNumber", min_share)
    return hits.select(F.col("value").alias("solicitationNumber"), F.col("share").alias("est_share"))


def capped_batches(notices: DataFrame, n: int = REQUEST_LIMIT) -> DataFrame:
    """The first ``n`` kept notices of each posting day and type, with their rank."""
    kept = notices.where(kept_notice())
    return cap_per_batch(kept, n).select(
        "notice_id", "batch_day", "ptype", F.col("rank").cast("int").alias("rank")
    )


def cap_loss_report(notices: DataFrame, n: int = REQUEST_LIMIT) -> DataFrame:
    """Kept notices per posting day and type, and how many a request limit would lose."""
    return (
        notices.where(kept_notice())
        .groupBy("batch_day", "ptype")
        .agg(F.count(F.lit(1)).alias("n_notices"))
        .withColumn("n_lost", F.greatest(F.col("n_notices") - F.lit(n), F.lit(0)).cast("long"))
    )


def department_contact_counts(notices: DataFrame, run_date: str | dt.date) -> DataFrame:
    """A day's unique contacts per department and sub-tier (null is a value of its own)."""
    contacts = nm.unique_contact_rows(frames_for_run(notices, run_date))
    return contacts.groupBy("department", "subTier").agg(F.count(F.lit(1)).alias("n_contacts"))


def previous_days(notices: DataFrame) -> DataFrame:
    """For each UTC landing date taken as a run date: the day it requests, as date and text."""
    runs = notices.select(utc_date("landed_at").alias("run_date")).distinct()
    window = F.date_sub(F.col("run_date"), 1)
    return runs.select("run_date", window.alias("window_day"), window_text(window).alias("window_text"))


def opportunities_by_number_history(notices: DataFrame) -> DataFrame:
    """Every posting day's last row per solicitation number, as the keyed load sees it.

    One row per (solicitationNumber, batch_day) with the winning row's type
    rank and its 22 stored columns: which day's version a snapshot holds can
    be traced back here.
    """
    from tenderflow.schemas import OPPORTUNITY_STORED_COLUMNS

    rows = nm.last_rows_by_number(frames_for_days(notices))
    return rows.select(
        "solicitationNumber",
        "batch_day",
        F.col("_ord._rank").cast("int").alias("type_rank"),
        *[c for c in OPPORTUNITY_STORED_COLUMNS if c != "solicitationNumber"],
    )


def feed_gap_report(pages: DataFrame) -> DataFrame:
    """Per posting day and type: pages fetched, the last page, and the pages never fetched.

    A request spans pages 0..last; a page number below the last that has no
    fetch at all means the day's notices are incomplete. The first of them is 0
    or follows a fetched page, so no range of page numbers is ever built.
    """
    slot = ["batch_day", "ptype", "page_no"]
    fetched = pages.select(*slot).where("page_no >= 0").distinct()
    batches = fetched.groupBy("batch_day", "ptype").agg(
        F.count(F.lit(1)).alias("n_pages_fetched"), F.max("page_no").alias("last_page")
    )
    starts = fetched.select("batch_day", "ptype", F.lit(0).alias("page_no")).distinct()
    after = fetched.select("batch_day", "ptype", (F.col("page_no") + 1).alias("page_no"))
    first = after.union(starts).join(fetched, slot, "left_anti").groupBy("batch_day", "ptype")
    missing = (
        first.agg(F.min("page_no").alias("first_missing"))
        .join(batches, ["batch_day", "ptype"])
        .select("batch_day", "ptype", "first_missing", F.expr("last_page + 1 - n_pages_fetched").alias("n_missing"))
        .where("n_missing > 0")
    )
    return batches.join(missing, ["batch_day", "ptype"], "left").select(
        "batch_day",
        "ptype",
        F.col("n_pages_fetched").cast("long").alias("n_pages_fetched"),
        F.col("last_page").cast("int").alias("last_page"),
        F.coalesce(F.col("n_missing"), F.lit(0)).cast("long").alias("n_missing"),
        F.col("first_missing").cast("int").alias("first_missing"),
    )


def contact_spelling_changes(notices: DataFrame) -> DataFrame:
    """Days on which a contact key's loaded spelling differs from its previous loaded day.

    For each posting day the contact load keeps, per lower-cased address,
    the spelling of the last kept row; this lists each change from one
    loaded day to the next (first appearances are not changes). The window
    per key holds one row per posting day, so its size is bounded by the
    number of days, not by the data.
    """
    from pyspark.sql import Window

    rows = nm.unique_contact_rows(frames_for_days(notices)).withColumn("email_key", email_key("EmailAddress"))
    per_day = rows.groupBy("email_key", "batch_day").agg(
        F.max(F.struct("_ord", "EmailAddress")).getField("EmailAddress").alias("spelling")
    )
    w = Window.partitionBy("email_key").orderBy("batch_day")
    return (
        per_day.withColumn("previous_spelling", F.lag("spelling").over(w))
        .withColumn("previous_day", F.lag("batch_day").over(w))
        .where(F.col("previous_spelling").isNotNull() & (F.col("spelling") != F.col("previous_spelling")))
        .select("email_key", "batch_day", "spelling", "previous_spelling", "previous_day")
    )
