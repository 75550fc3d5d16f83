"""End-to-end runs: the daily sync, the sync from raw feed pages and the backfill.

Order of effects, for every run:

1. Resolve the opportunity spec's field names against the catalog. A missing
   name fails the run before anything is written.
2. Publish the new contact snapshot.
3. Publish the new opportunity snapshot (contacts must exist to link to).

Snapshots go to a ``SnapshotStore``; inputs are never rewritten.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderflow.functions.dates import batch_day_of
from tenderflow.functions.records import json_record
from tenderflow.operators import upsert
from tenderflow.operators.mapping import require_resolved
from tenderflow.plans import notices as nm
from tenderflow.plans.daily import frames_for_days, frames_for_run
from tenderflow.schemas import (
    CONTACT_COLUMNS,
    OPPORTUNITY_COLUMNS,
    TARGET_CONTACTS,
    TARGET_OPPORTUNITIES,
)
from tenderflow.sources import feed
from tenderflow.sources.snapshots import SnapshotStore

log = logging.getLogger(__name__)

DEFAULT_OPPORTUNITY_SPEC = 72


@dataclass
class SyncResult:
    contacts: DataFrame
    opportunities: DataFrame
    rows_sent: DataFrame
    contacts_path: str
    opportunities_path: str


def contact_batch(frames: nm.NoticeFrames) -> DataFrame:
    """Unique contacts of every day in the frames, stamped with their posting day."""
    return nm.unique_contact_rows(frames).withColumn("loaded_day", F.col("batch_day"))


def opportunity_batch(frames: nm.NoticeFrames, by_day: bool = True) -> DataFrame:
    """The last opportunity row per number and day (or per number), stamped with its posting day."""
    return nm.last_rows_by_number(frames, by_day).withColumn("loaded_day", F.col("batch_day"))


def count_rows_sent(frames: nm.NoticeFrames, contacts: DataFrame, *by: str) -> DataFrame:
    """Rows a run sends of each dataset, zeros included, in total or ``by`` posting day.

    ``contacts`` is the run's contact batch. The opportunity count is the fan-out
    ``n_notices * n_primary * max(n_secondary, 1)`` summed over the groups, so it
    needs no fan-out.
    """
    datasets = ["contacts", "opportunities"]
    sent = contacts.select(*by, F.lit(1).alias("contacts")).unionByName(
        frames.stats.select(*by, F.col("n_rows").alias("opportunities")), allowMissingColumns=True
    )
    sums = sent.groupBy(*by).agg(*[F.coalesce(F.sum(d), F.lit(0)).cast("long").alias(d) for d in datasets])
    return sums.unpivot(list(by), datasets, "dataset", "rows_sent")


def _stored(batch: DataFrame, store: SnapshotStore, dataset: str) -> DataFrame:
    """Write a batch beside the snapshots and read it back, so that it is computed once."""
    folder = f"{store.root}/batches/{dataset}-{uuid.uuid4().hex}"
    batch.write.parquet(folder)
    return batch.sparkSession.read.schema(batch.schema).parquet(folder)


def load_frames(
    spark: SparkSession,
    frames: nm.NoticeFrames,
    target_contacts: DataFrame,
    target_opportunities: DataFrame,
    store: SnapshotStore,
    note: str,
) -> tuple[str, str, DataFrame]:
    """Publish both new snapshots, contacts first; returns their paths and the contact batch."""
    contacts = _stored(contact_batch(frames), store, "contacts")
    new_contacts = upsert.upsert_contacts(target_contacts, contacts)
    contacts_path, n_contacts = store.publish("contacts", new_contacts, note)
    log.info("published contact snapshot %s (%d rows)", contacts_path, n_contacts)
    new_opps = upsert.upsert_opportunities(target_opportunities, opportunity_batch(frames, by_day=False))
    opps_path, n_opps = store.publish("opportunities", new_opps, note)
    log.info("published opportunity snapshot %s (%d rows)", opps_path, n_opps)
    return contacts_path, opps_path, contacts


def report_rows_sent(rows_sent: DataFrame, store: SnapshotStore, note: str) -> DataFrame:
    """Write the run's rows-sent report beside its snapshots, log it, and read it back.

    The report has one row per dataset (and posting day for multi-day runs),
    so collecting it for the log is cheap.
    """
    folder = f"{store.root}/rows_sent/{note.replace(' ', '_').replace('/', '-')}"
    rows_sent.write.mode("errorifexists").parquet(folder)
    report = rows_sent.sparkSession.read.schema(rows_sent.schema).parquet(folder)
    for row in report.collect():
        log.info("rows sent %s", row.asDict())
    return report


def _result(spark, contacts_path, opps_path, rows_sent) -> SyncResult:
    contacts = spark.read.schema(TARGET_CONTACTS).parquet(contacts_path)
    opps = spark.read.schema(TARGET_OPPORTUNITIES).parquet(opps_path)
    return SyncResult(contacts, opps, rows_sent, contacts_path, opps_path)


def daily_sync(
    notices: DataFrame,
    target_contacts: DataFrame,
    target_opportunities: DataFrame,
    specs: DataFrame,
    catalog: DataFrame,
    run_date: str | dt.date,
    store: SnapshotStore,
    spec_id: int = DEFAULT_OPPORTUNITY_SPEC,
) -> SyncResult:
    """Load yesterday's contacts, then opportunities, into new snapshots."""
    spark = notices.sparkSession
    require_resolved(specs, catalog, spec_id)
    frames = frames_for_run(notices, run_date)
    day = batch_day_of(run_date)
    contacts_path, opps_path, batch = load_frames(
        spark, frames, target_contacts, target_opportunities, store, f"daily {day}"
    )
    sent = report_rows_sent(count_rows_sent(frames, batch), store, f"daily-{day}")
    return _result(spark, contacts_path, opps_path, sent)


def backfill_sync(
    notices: DataFrame,
    target_contacts: DataFrame,
    target_opportunities: DataFrame,
    specs: DataFrame,
    catalog: DataFrame,
    store: SnapshotStore,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    spec_id: int = DEFAULT_OPPORTUNITY_SPEC,
) -> SyncResult:
    """Load every posting day in ``[start, end]`` (all days by default) in one pass.

    Each day is reduced on its own (its unique contacts, its last row per
    number); across days the newest day wins and a day never overwrites a
    row written by a later one. That makes the outcome independent of the
    order in which days are applied, so one merge over all days equals
    loading them day after day, without rewriting the snapshots once per day.
    """
    spark = notices.sparkSession
    require_resolved(specs, catalog, spec_id)
    frames = frames_for_days(notices, start, end)
    contacts_path, opps_path, batch = load_frames(
        spark, frames, target_contacts, target_opportunities, store, f"backfill {start}..{end}"
    )
    sent = report_rows_sent(count_rows_sent(frames, batch, "batch_day"), store, f"backfill-{start}-{end}")
    return _result(spark, contacts_path, opps_path, sent)


def backfill_day_by_day(
    notices: DataFrame,
    target_contacts: DataFrame,
    target_opportunities: DataFrame,
    specs: DataFrame,
    catalog: DataFrame,
    store: SnapshotStore,
    days: list[dt.date],
    spec_id: int = DEFAULT_OPPORTUNITY_SPEC,
) -> SyncResult:
    """The same load applied one day at a time, each day reading the last snapshots.

    Slower (one snapshot rewrite per day); kept for reruns of single days and
    as the literal form of the backfill.
    """
    spark = notices.sparkSession
    require_resolved(specs, catalog, spec_id)
    contacts, opps = target_contacts, target_opportunities
    contacts_path = opps_path = None
    sent = []
    for day in days:
        frames = frames_for_days(notices, day, day)
        contacts_path, opps_path, batch = load_frames(spark, frames, contacts, opps, store, f"day {day}")
        contacts = spark.read.schema(TARGET_CONTACTS).parquet(contacts_path)
        opps = spark.read.schema(TARGET_OPPORTUNITIES).parquet(opps_path)
        sent.append(count_rows_sent(frames, batch, "batch_day"))
    if contacts_path is None:
        raise ValueError("no days to load")
    rows = sent[0]
    for other in sent[1:]:
        rows = rows.unionByName(other)
    return _result(spark, contacts_path, opps_path, rows)


def linked_opportunities(result: SyncResult) -> DataFrame:
    """The new opportunity snapshot with each row's linked contact address."""
    linked = upsert.link_to_contacts(result.opportunities, result.contacts)
    return linked.select("solicitationNumber", "primary_email", "loaded_day", "linked_email")


def outreach_digest(result: SyncResult, day: dt.date) -> DataFrame:
    """For each contact, the opportunities that were loaded for a posting day, by number.

    Opportunities without a link reach nobody and are left out. A contact's list holds
    one day's opportunities at most, since it is what goes into one message.
    """
    loaded = result.opportunities.where(F.col("loaded_day") == F.lit(day))
    linked = upsert.link_to_contacts(loaded, result.contacts).where(F.col("linked_email").isNotNull())
    lists = linked.groupBy("linked_email").agg(
        F.array_sort(F.collect_list(F.struct("solicitationNumber", "title", "uiLink"))).alias("opportunities")
    )
    return lists.select("linked_email", F.size("opportunities").cast("long").alias("n_opportunities"), "opportunities")


def land_feed_notices(pages: DataFrame, run_date: str | dt.date, folder: str) -> DataFrame:
    """Decode the day's used feed responses once and land them as a table.

    Fails before writing if any used response is bad. Later steps read the
    landed table, so bodies are parsed once however many outputs follow.
    """
    day = batch_day_of(run_date)
    used = feed.notice_feed_scan(pages, start=day, end=day)
    feed.check_used_pages(used)
    decoded = feed.as_landed_notices(feed.response_unnest(used))
    decoded.write.mode("errorifexists").parquet(folder)
    return pages.sparkSession.read.parquet(folder)


def _write_records(df: DataFrame, columns, folder: str) -> int:
    from pyspark.sql import Observation

    seen = Observation(f"sent_{abs(hash(folder))}")
    records = df.select(json_record(columns).alias("value")).observe(
        seen, F.count(F.lit(1)).alias("n")
    )
    records.write.mode("errorifexists").text(folder)
    return int(seen.get.get("n", 0))


def feed_json_sync(pages: DataFrame, run_date: str | dt.date, folder: str) -> DataFrame:
    """Yesterday's run from raw feed pages: JSON record files and rows sent.

    Unique contacts are written first, then opportunities, as JSON lines with
    every key present. Returns ``(dataset, rows_sent)``.
    """
    spark = pages.sparkSession
    folder = folder.rstrip("/")
    landed = land_feed_notices(pages, run_date, f"{folder}/notices")
    frames = frames_for_run(landed, run_date)
    n_contacts = _write_records(
        nm.unique_contact_rows(frames), CONTACT_COLUMNS, f"{folder}/contacts"
    )
    n_opps = _write_records(
        nm.opportunity_rows(frames), OPPORTUNITY_COLUMNS, f"{folder}/opportunities"
    )
    return spark.createDataFrame(
        [("contacts", n_contacts), ("opportunities", n_opps)], "dataset string, rows_sent bigint"
    )
