"""Incremental loads from a stream of landed notices.

Notices land in files, in arrival order; rows of one posting day may arrive
over many micro-batches and many days late. A day's result depends on all of
its rows (first contact per address, last row per number), so a micro-batch
is used only to find what it touches, which is then worked out again from every
row seen so far: whole days for the keyed loads, and the solicitation numbers of the
new notices for the contacts of each day.

Durability and replay:

* Progress (files read, batches committed) lives in the stream checkpoint.
* Every micro-batch's rows are kept under
  ``<work>/seen/batch_day=<day>/epoch=<id>``, written with dynamic partition
  overwrite, so a replayed epoch leaves exactly one copy, and a reload lists
  only the folders of the days it touches.
* Keyed loads are idempotent and order-independent (newest day wins, a day
  never overwrites a later one), so replaying an epoch after a crash, or
  reloading a day again when its late rows arrive, changes nothing that a
  single load of the complete day would not.

No state is held in memory across batches and no day is gathered into one
task: every reload is an ordinary distributed plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tenderflow.operators.mapping import require_resolved
from tenderflow.plans import notices as nm
from tenderflow.plans.sync import DEFAULT_OPPORTUNITY_SPEC, load_frames
from tenderflow.schemas import CONTACT_COLUMNS, NOTICES, TARGET_CONTACTS, TARGET_OPPORTUNITIES
from tenderflow.sources.snapshots import SnapshotStore
from tenderflow.sources.tables import read_written, stored


# What the loads read of a landed notice: its place in the feed and the payload the target can take.
LOADED_FIELDS = T.StructType(
    [f for f in NOTICES.fields if f.name not in ("landed_at", "noticeId", "description", "resourceLinks")]
)


class SeenRows:
    """Every landed row a stream has delivered, by epoch and posting day, with the fields the loads read."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def record(self, batch: DataFrame, epoch: int) -> None:
        """Keep a micro-batch's rows under ``batch_day=<d>/epoch=<id>``.

        Dynamic partition overwrite replaces exactly the (day, epoch) folders
        this batch writes, so replaying an epoch leaves one copy of its rows.
        Rebalancing gives small days one task each and splits heavy ones.
        """
        (
            batch.select(*LOADED_FIELDS.names, F.lit(epoch).cast("long").alias("epoch"))
            .hint("rebalance", F.col("batch_day"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_day", "epoch")
            .parquet(self.root)
        )

    def days(self, days: list) -> DataFrame:
        """All rows seen so far for ``days``; only those days' folders are listed."""
        paths = [f"{self.root}/batch_day={d.isoformat()}" for d in days]
        rows = self.spark.read.schema(LOADED_FIELDS).option("basePath", self.root).parquet(*paths)
        return rows.select(*LOADED_FIELDS.names)


def touched_days(batch: DataFrame) -> list:
    """Posting days present in a micro-batch (a handful of dates, collected)."""
    return sorted(r.batch_day for r in batch.select("batch_day").distinct().collect())


def notice_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(NOTICES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


@dataclass
class IncrementalLoad:
    """Streams landed notices into the contact and opportunity snapshots.

    ``initial_contacts`` and ``initial_opportunities`` are the snapshots
    before the first load; afterwards the store's latest versions are used.
    """

    spark: SparkSession
    landing: str
    work: str
    checkpoint: str
    initial_contacts: str
    initial_opportunities: str
    specs: DataFrame
    catalog: DataFrame
    spec_id: int = DEFAULT_OPPORTUNITY_SPEC
    max_files_per_trigger: int | None = None

    def __post_init__(self) -> None:
        self.store = SnapshotStore(self.spark, f"{self.work.rstrip('/')}/snapshots")

    def _current(self, dataset: str, initial: str, schema) -> DataFrame:
        current = self.store.read(dataset, schema)
        return current if current is not None else self.spark.read.schema(schema).parquet(initial)

    def _process(self, batch: DataFrame, epoch: int) -> None:
        seen = SeenRows(self.spark, f"{self.work.rstrip('/')}/seen")
        seen.record(batch, epoch)
        days = touched_days(batch)
        if not days:
            return
        frames = nm.prepare(nm.keep_notices(seen.days(days)))
        contacts = self._current("contacts", self.initial_contacts, TARGET_CONTACTS)
        opps = self._current("opportunities", self.initial_opportunities, TARGET_OPPORTUNITIES)
        load_frames(self.spark, frames, contacts, opps, self.store, f"epoch {epoch}: days {days[0]}..{days[-1]}")

    def start(self, available_now: bool = True) -> StreamingQuery:
        require_resolved(self.specs, self.catalog, self.spec_id)
        writer = (
            notice_stream(self.spark, self.landing, self.max_files_per_trigger)
            .writeStream.foreachBatch(self._process)
            .option("checkpointLocation", self.checkpoint)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def opportunities(self) -> DataFrame:
        return self._current("opportunities", self.initial_opportunities, TARGET_OPPORTUNITIES)

    def contacts(self) -> DataFrame:
        return self._current("contacts", self.initial_contacts, TARGET_CONTACTS)


# What tells one solicitation number of a day and notice type from another.
_NUMBER = ("batch_day", "ptype", "solicitationNumber")

_NOTICE_PLACE = "struct<page_no: int, page_pos: int, notice_id: bigint>"
_KEPT_CONTACTS = (
    f"_ord struct<_rank: int, n: {_NOTICE_PLACE}, p: struct<_nord: {_NOTICE_PLACE}, _contact_pos: int>>, "
    + "".join(f"{c} string, " for c in CONTACT_COLUMNS)
    + "batch_day date"
)


@dataclass
class DailyContactsStream:
    """Maintains, per posting day, that day's unique primary contacts.

    New notices can change the contacts of their own solicitation numbers only.
    So a micro-batch works out the contacts of those numbers again, from all their
    notices seen so far, and keeps them under ``epoch=<id>``, which a replay replaces.

    More notices never move a contact's first row back in feed order. Of the
    rows kept for an address and day, the first is therefore the current one, and it
    replaces the others when the result is read.
    """

    spark: SparkSession
    landing: str
    work: str
    checkpoint: str
    max_files_per_trigger: int | None = None

    @property
    def result_path(self) -> str:
        return f"{self.work.rstrip('/')}/daily_contacts"

    def _process(self, batch: DataFrame, epoch: int) -> None:
        seen = SeenRows(self.spark, f"{self.work.rstrip('/')}/seen")
        seen.record(batch, epoch)
        days = touched_days(batch)
        if not days:
            return
        kept = nm.keep_notices(seen.days(days))
        if epoch > 0:  # in the first epoch, every number is new
            touched = nm.keep_notices(batch).select(*_NUMBER).where("solicitationNumber is not null").distinct()
            kept = kept.join(stored(touched, "touched-numbers"), list(_NUMBER), "left_semi")
        contacts = nm.unique_contact_rows(nm.prepare(kept)).withColumn("epoch", F.lit(epoch).cast("long"))
        (
            contacts.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("epoch")
            .parquet(self.result_path)
        )

    def start(self, available_now: bool = True) -> StreamingQuery:
        writer = (
            notice_stream(self.spark, self.landing, self.max_files_per_trigger)
            .writeStream.foreachBatch(self._process)
            .option("checkpointLocation", self.checkpoint)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def result(self) -> DataFrame:
        """Every posting day's unique contacts so far (empty, with its schema, before any)."""
        kept = read_written(self.spark, self.result_path, _KEPT_CONTACTS)
        others = [c for c in CONTACT_COLUMNS if c != "EmailAddress"]
        first = kept.groupBy("batch_day", "EmailAddress").agg(F.min(F.struct("_ord", *others)).alias("_c"))
        return first.select("batch_day", "EmailAddress", "_c.*").select("batch_day", *CONTACT_COLUMNS)
