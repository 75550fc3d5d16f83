"""Packaged jobs: each takes a session and a folder of tables and returns a DataFrame.

These are the named, ready-to-run forms of the plans, with the parameters of
the standard reporting run (``RUN_DATE``, the specs below). Jobs that write
(snapshots, sink files, quarantine tables) write into a fresh folder under
the session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderflow.functions import records, text
from tenderflow.functions.dates import batch_day_of
from tenderflow.operators import filters, mapping, reshape, upsert
from tenderflow.plans import audits, daily, reports, sync
from tenderflow.plans import notices as nm
from tenderflow.schemas import (
    CONTACT_COLUMNS,
    ROLE_PRIMARY,
    ROLE_SECONDARY,
    TARGET_OPPORTUNITY_COLUMNS,
)
from tenderflow.session import fresh_folder
from tenderflow.sources import feed, pulls, sinks
from tenderflow.sources.snapshots import SnapshotStore
from tenderflow.sources.tables import read_table, stored, table_path
from tenderflow.streaming import FeedLanding

# The standard reporting run: run date, and the posting day it loads.
RUN_DATE = "2026-11-19"
CONTACT_SPEC = 71
OPPORTUNITY_SPEC = 72
# Windows of the packaged filter and feed-decoding jobs.
POSTED_WINDOW = ("2026-11-10", "2026-11-16")
FEED_WINDOW = ("2026-11-11", "2026-11-20")
BATCH_SIZE = 1000
# Most joined rows of a bucket in the packaged report on how joins are split.
BUCKET_ROWS = 20


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _notices(spark, root):
    return _t(spark, root, "notices")


def _written(df: DataFrame, folder: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


# --- the daily run ---------------------------------------------------------


def opportunities(spark: SparkSession, root: str) -> DataFrame:
    return daily.opportunities(_notices(spark, root), RUN_DATE)


def unique_contacts(spark: SparkSession, root: str) -> DataFrame:
    return daily.unique_contacts(_notices(spark, root), RUN_DATE)


def opportunities_null_keys_match(spark: SparkSession, root: str) -> DataFrame:
    return daily.opportunities(_notices(spark, root), RUN_DATE, null_keys_match=True)


def unique_contacts_null_keys_match(spark: SparkSession, root: str) -> DataFrame:
    return daily.unique_contacts(_notices(spark, root), RUN_DATE, null_keys_match=True)


def join_primary(spark: SparkSession, root: str) -> DataFrame:
    return daily.join_primary(_notices(spark, root), RUN_DATE)


def join_secondary(spark: SparkSession, root: str) -> DataFrame:
    return daily.join_secondary(_notices(spark, root), RUN_DATE)


def dedup_first(spark: SparkSession, root: str) -> DataFrame:
    return daily.dedup_first(_notices(spark, root), RUN_DATE)


def union_batches(spark: SparkSession, root: str) -> DataFrame:
    return daily.union_batches(_notices(spark, root))


def load_counts(spark: SparkSession, root: str) -> DataFrame:
    return daily.load_counts(_notices(spark, root), RUN_DATE)


def _store(spark: SparkSession, purpose: str) -> SnapshotStore:
    return SnapshotStore(spark, fresh_folder(spark, purpose))


def _targets(spark, root):
    return (
        _t(spark, root, "target_contacts"),
        _t(spark, root, "target_opportunities"),
        _t(spark, root, "import_specs"),
        _t(spark, root, "field_catalog"),
    )


def _daily_sync(spark: SparkSession, root: str) -> sync.SyncResult:
    contacts, opps, specs, catalog = _targets(spark, root)
    return sync.daily_sync(
        _notices(spark, root), contacts, opps, specs, catalog, RUN_DATE, _store(spark, "daily-sync"), OPPORTUNITY_SPEC
    )


def daily_sync(spark: SparkSession, root: str) -> DataFrame:
    return sync.linked_opportunities(_daily_sync(spark, root))


def outreach_digest(spark: SparkSession, root: str) -> DataFrame:
    """After the daily run, what to write to each contact about."""
    return sync.outreach_digest(_daily_sync(spark, root), batch_day_of(RUN_DATE))


def backfill_sync(spark: SparkSession, root: str) -> DataFrame:
    contacts, opps, specs, catalog = _targets(spark, root)
    result = sync.backfill_sync(
        _notices(spark, root), contacts, opps, specs, catalog, _store(spark, "backfill"), spec_id=OPPORTUNITY_SPEC
    )
    return result.opportunities.select(*TARGET_OPPORTUNITY_COLUMNS)


def feed_json_sync(spark: SparkSession, root: str) -> DataFrame:
    return sync.feed_json_sync(_t(spark, root, "feed_pages"), RUN_DATE, fresh_folder(spark, "feed-sync"))


# --- keyed loads -------------------------------------------------------------


def _day_frames(spark, root):
    return daily.frames_for_run(_notices(spark, root), RUN_DATE)


def upsert_contacts(spark: SparkSession, root: str) -> DataFrame:
    target = _t(spark, root, "target_contacts")
    batch = sync.contact_batch(_day_frames(spark, root))
    new = upsert.upsert_contacts(target, batch)
    return _written(new, fresh_folder(spark, "contacts-snapshot"))


def upsert_opportunities(spark: SparkSession, root: str) -> DataFrame:
    target = _t(spark, root, "target_opportunities")
    batch = sync.opportunity_batch(_day_frames(spark, root))
    new = upsert.upsert_opportunities(target, batch)
    return _written(new, fresh_folder(spark, "opportunities-snapshot"))


def contact_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    decisions = upsert.contact_decisions(
        sync.contact_batch(_day_frames(spark, root)), _t(spark, root, "target_contacts")
    )
    return decisions.select("EmailAddress", "n_target_rows", "action")


def opportunity_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    decisions = upsert.opportunity_decisions(
        sync.opportunity_batch(_day_frames(spark, root)), _t(spark, root, "target_opportunities")
    )
    return decisions.select("solicitationNumber", "action")


def contact_upsert_rejects(spark: SparkSession, root: str) -> DataFrame:
    decisions = upsert.contact_decisions(
        sync.contact_batch(_day_frames(spark, root)), _t(spark, root, "target_contacts")
    )
    return _written(upsert.contact_rejects(decisions), fresh_folder(spark, "contact-rejects"))


def target_contact_multi_match(spark: SparkSession, root: str) -> DataFrame:
    return upsert.multi_match_keys(_t(spark, root, "target_contacts"))


def link_to_contacts(spark: SparkSession, root: str) -> DataFrame:
    linked = upsert.link_to_contacts(_t(spark, root, "target_opportunities"), _t(spark, root, "target_contacts"))
    return linked.select("solicitationNumber", "primary_email", "linked_email")


def unlinked_opportunities(spark: SparkSession, root: str) -> DataFrame:
    return link_to_contacts(spark, root).where(F.col("linked_email").isNull()).select(
        "solicitationNumber", "primary_email"
    )


# --- care of the targets -----------------------------------------------------


def _contacts_and_opportunities(spark, root):
    return _notices(spark, root), _t(spark, root, "target_contacts"), _t(spark, root, "target_opportunities")


def target_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return audits.target_reconciliation(*_contacts_and_opportunities(spark, root))


def target_repair_upload(spark: SparkSession, root: str) -> DataFrame:
    """The records to send again; they are also written as upload files, contacts first."""
    sent = []
    for name, compared in zip(
        ("contacts", "opportunities"), audits.reconciled_targets(*_contacts_and_opportunities(spark, root)), strict=True
    ):
        rows = stored(audits.repairs(compared), f"{name}-to-repair")
        sinks.write_json_arrays(rows.select("expected.*"), fresh_folder(spark, f"{name}-repair-arrays"), BATCH_SIZE)
        columns = rows.schema["expected"].dataType.fieldNames()
        record = F.map_from_arrays(F.array(*map(F.lit, columns)), F.array(*[F.col(f"expected.{c}") for c in columns]))
        sent.append(rows.select(F.lit(name).alias("dataset"), "record_key", "loaded_day", record.alias("record")))
    return sent[0].union(sent[1])


def target_change_log(spark: SparkSession, root: str) -> DataFrame:
    return audits.target_change_log(_notices(spark, root))


def contact_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    return audits.contact_gap_fill(_notices(spark, root))


def contact_snapshot_merge(spark: SparkSession, root: str) -> DataFrame:
    return _written(upsert.merge_same_contacts(_t(spark, root, "target_contacts")), fresh_folder(spark, "merged-contacts"))


def retire_closed_opportunities(spark: SparkSession, root: str) -> DataFrame:
    """The closed opportunities; they are archived, and a snapshot without them is written."""
    opportunities = _t(spark, root, "target_opportunities")
    judged = stored(audits.closing_reasons(opportunities, _notices(spark, root), RUN_DATE), "judged-opportunities")
    still_open = judged.where(F.col("reason").isNull()).select(*TARGET_OPPORTUNITY_COLUMNS)
    still_open.write.parquet(fresh_folder(spark, "open-opportunities"))
    closed = _written(judged.where(F.col("reason").isNotNull()), fresh_folder(spark, "closed-opportunities"))
    return closed.select("solicitationNumber", "loaded_day", "reason")


# --- specs and mappings ------------------------------------------------------


def resolve_field_ids(spark: SparkSession, root: str) -> DataFrame:
    return mapping.resolve_field_ids(_t(spark, root, "import_specs"), _t(spark, root, "field_catalog"), OPPORTUNITY_SPEC)


def opportunity_import_definition(spark: SparkSession, root: str) -> DataFrame:
    return mapping.opportunity_import_definition(
        _t(spark, root, "import_specs"), _t(spark, root, "field_catalog"), OPPORTUNITY_SPEC
    )


def contact_import_definition(spark: SparkSession, root: str) -> DataFrame:
    return mapping.contact_import_definition(_t(spark, root, "import_specs"), CONTACT_COLUMNS)


def contact_field_mapping(spark: SparkSession, root: str) -> DataFrame:
    pairs = mapping.spec_mapping(_t(spark, root, "import_specs"), CONTACT_SPEC)
    return mapping.apply_field_mapping(unique_contacts(spark, root), pairs, order="spec")


def opportunity_field_mapping(spark: SparkSession, root: str) -> DataFrame:
    pairs = mapping.spec_mapping(_t(spark, root, "import_specs"), OPPORTUNITY_SPEC)
    return mapping.apply_field_mapping(opportunities(spark, root), pairs)


def catalog_missing_fields(spark: SparkSession, root: str) -> DataFrame:
    return mapping.catalog_missing_fields(_t(spark, root, "import_specs"), _t(spark, root, "field_catalog"))


def field_catalog_scan(spark: SparkSession, root: str) -> DataFrame:
    return mapping.field_catalog_scan(_t(spark, root, "field_catalog"))


# --- sinks -------------------------------------------------------------------


def contact_bulk_sink(spark: SparkSession, root: str) -> DataFrame:
    return sinks.write_json_arrays(unique_contacts(spark, root), fresh_folder(spark, "contact-arrays"), BATCH_SIZE)


def opportunity_bulk_sink(spark: SparkSession, root: str) -> DataFrame:
    """Contacts are written (and complete) before any opportunity file."""
    frames = _day_frames(spark, root)
    sinks.write_json_arrays(
        nm.unique_contact_rows(frames).select(*CONTACT_COLUMNS), fresh_folder(spark, "contact-arrays"), BATCH_SIZE
    )
    opps = nm.opportunity_table(nm.opportunity_rows(frames))
    return sinks.write_json_arrays(opps, fresh_folder(spark, "opportunity-arrays"), BATCH_SIZE)


def to_json_records(spark: SparkSession, root: str) -> DataFrame:
    return records.to_json_records(unique_contacts(spark, root), key="EmailAddress")


# --- reports -----------------------------------------------------------------


def department_contact_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.department_contact_counts(_notices(spark, root), RUN_DATE)


def notice_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.notice_quality_report(_notices(spark, root))


def invalid_contact_mentions(spark: SparkSession, root: str) -> DataFrame:
    bad = reports.invalid_contact_mentions(_notices(spark, root))
    return _written(bad, fresh_folder(spark, "quarantine-mentions"))


def batch_fanout_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.batch_fanout_report(_notices(spark, root))


def repeated_notice_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.repeated_notice_report(_notices(spark, root))


def refetch_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return reports.refetch_conflicts(_t(spark, root, "feed_pages"))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.late_arrival_report(_notices(spark, root))


def daily_volume_by_type(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_volume_by_type(_notices(spark, root))


def contact_first_seen(spark: SparkSession, root: str) -> DataFrame:
    return reports.contact_first_seen(_notices(spark, root))


def solicitation_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    return reports.solicitation_lifecycle(_notices(spark, root))


def approx_distinct_contacts_daily(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_distinct_contacts_daily(_notices(spark, root))


def approx_top_fanout_keys(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_top_fanout_keys(_notices(spark, root))


def cap_per_batch(spark: SparkSession, root: str) -> DataFrame:
    return reports.capped_batches(_notices(spark, root))


def cap_loss_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.cap_loss_report(_notices(spark, root))


def previous_day(spark: SparkSession, root: str) -> DataFrame:
    return reports.previous_days(_notices(spark, root))


# --- operators on their own --------------------------------------------------


def flatten_struct(spark: SparkSession, root: str) -> DataFrame:
    df = _notices(spark, root).select("notice_id", "officeAddress")
    return reshape.flatten_struct(df, ["officeAddress"], reshape.underscored)


def explode_contacts(spark: SparkSession, root: str) -> DataFrame:
    mentions = reshape.explode_contacts(_notices(spark, root), carry=("notice_id", "solicitationNumber"))
    return mentions.select(
        "notice_id", "contact_pos", "solicitationNumber", "type", "email", "phone", "title", "fullName"
    )


def filter_valid_email(spark: SparkSession, root: str) -> DataFrame:
    mentions = explode_contacts(spark, root)
    return filters.filter_valid_email(mentions).select("notice_id", "contact_pos", "email")


def split_by_role(spark: SparkSession, root: str) -> DataFrame:
    valid = filters.filter_valid_email(explode_contacts(spark, root))
    roles = valid.where(F.col("type").isin(ROLE_PRIMARY, ROLE_SECONDARY))
    return roles.select(
        "notice_id",
        "contact_pos",
        F.col("type").alias("role"),
        "solicitationNumber",
        "email",
        "phone",
        "title",
        text.first_name("fullName").alias("firstName"),
        text.last_name("fullName").alias("lastName"),
    )


def _names(spark, root, out: str, fn) -> DataFrame:
    mentions = explode_contacts(spark, root)
    return mentions.select("notice_id", "contact_pos", "fullName", fn(F.col("fullName")).alias(out))


def first_name(spark: SparkSession, root: str) -> DataFrame:
    return _names(spark, root, "first_name", text.first_name)


def last_name(spark: SparkSession, root: str) -> DataFrame:
    return _names(spark, root, "last_name", text.last_name)


def title_case(spark: SparkSession, root: str) -> DataFrame:
    return _names(spark, root, "titled", text.title_case)


def stringify(spark: SparkSession, root: str) -> DataFrame:
    n = _notices(spark, root)
    flat = reshape.flatten_struct(
        n.select("notice_id", *feed.FLAT_NOTICE_COLUMNS[:13], "officeAddress", "uiLink"),
        ["officeAddress"],
        reshape.underscored,
    )
    return records.stringify(flat.select("notice_id", *feed.FLAT_NOTICE_COLUMNS), "nan")


def filter_posted_window(spark: SparkSession, root: str) -> DataFrame:
    start, end = POSTED_WINDOW
    return filters.filter_posted_window(_notices(spark, root), start, end).select("notice_id", "batch_day")


def filter_notice_type(spark: SparkSession, root: str) -> DataFrame:
    return filters.filter_notice_type(_notices(spark, root)).select("notice_id", "ptype")


def filter_active(spark: SparkSession, root: str) -> DataFrame:
    return filters.filter_active(_notices(spark, root)).select("notice_id")


# --- the feed ----------------------------------------------------------------


def notice_feed_scan(spark: SparkSession, root: str) -> DataFrame:
    return feed.notice_feed_scan(_t(spark, root, "feed_pages"))


def _window_notices(spark, root) -> DataFrame:
    start, end = FEED_WINDOW
    used = feed.notice_feed_scan(_t(spark, root, "feed_pages"), start=start, end=end)
    return feed.response_unnest(used)


def response_unnest(spark: SparkSession, root: str) -> DataFrame:
    return _window_notices(spark, root)


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    return feed.conform_notices(_window_notices(spark, root))


def feed_page_validation(spark: SparkSession, root: str) -> DataFrame:
    verdicts = feed.feed_page_validation(_t(spark, root, "feed_pages"))
    feed.quarantine_pages(verdicts, fresh_folder(spark, "quarantine-pages"))
    return verdicts


def fanout_salting_plan(spark: SparkSession, root: str) -> DataFrame:
    return reports.fanout_salting_plan(_notices(spark, root), BUCKET_ROWS)


def land_feed_pages(spark: SparkSession, root: str) -> DataFrame:
    """The notices of the latest usable response of every page; bad ones are set aside.

    Pages without a usable response are written beside the landed notices.
    """
    work = fresh_folder(spark, "feed-landing")
    # The pattern also matches a table that is a single file, which a stream can't read by its name.
    pages = table_path(root, "feed_pages") + "*"
    landing = FeedLanding(spark, pages, f"{work}/landed", f"{work}/checkpoint")
    landing.start().awaitTermination()
    landing.unanswered().write.parquet(f"{work}/unanswered")
    return landing.notices()


def paged_feed_scan(spark: SparkSession, root: str) -> DataFrame:
    """The notices of all whole pulls; failed ones are written out, to be made again."""
    replies = _t(spark, root, "feed_replies")
    # Both are small, and read more than once.
    decided = stored(pulls.deciding_replies(replies), "deciding-replies")
    ends = stored(pulls.pull_ends(_t(spark, root, "feed_pulls"), decided), "pull-ends")
    pulls.failed_pulls(ends).write.parquet(fresh_folder(spark, "failed-pulls"))
    return pulls.pulled_notices(replies, decided, ends)


def opportunities_by_number_history(spark: SparkSession, root: str) -> DataFrame:
    return reports.opportunities_by_number_history(_notices(spark, root))


def feed_gap_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.feed_gap_report(_t(spark, root, "feed_pages"))


def contact_spelling_changes(spark: SparkSession, root: str) -> DataFrame:
    return reports.contact_spelling_changes(_notices(spark, root))
