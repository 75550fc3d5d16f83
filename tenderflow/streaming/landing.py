"""Landing of raw feed responses as notices, from a stream in any order.

A page of the feed is often fetched more than once: after an error, or again
days later. The landed table always holds the notices of the latest usable
response of each page, whatever the order of arrival. An older response that arrives
late changes nothing, an empty page takes its notices away, and a bad response
is set aside.

Nothing is rewritten. Each micro-batch adds, in folders of its own,

* ``notices``: the notices of its latest usable response of every page,
* ``responses``: which responses these are, written last,
* ``quarantine``: the bad responses, with the verdict on them.

Readers take the notices of the latest of all ``responses``. So they never see
half a batch, and a batch that is repeated after a stop replaces its own folders.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tenderflow.schemas import FEED_PAGES, NOTICES
from tenderflow.sources.feed import SLOT, USABLE_VERDICTS, decoded_notices, page_judgement
from tenderflow.sources.tables import read_written

# What a notice brings itself; the rest is known from its page.
PAYLOAD = T.StructType([f for f in NOTICES if f.name not in ("notice_id", *SLOT, "page_pos", "landed_at")])
RESPONSES = T.StructType([f for f in FEED_PAGES if f.name in (*SLOT, "page_id", "fetched_at")]).add("epoch", "long")
QUARANTINE = T.StructType([*FEED_PAGES, T.StructField("verdict", T.StringType()), T.StructField("epoch", T.LongType())])
# Places of notices on a page, in the lower bits of their ids.
PLACE_BITS = 24


@dataclass
class FeedLanding:
    """Streams feed responses from the folder ``pages`` into a table under ``work``."""

    spark: SparkSession
    pages: str
    work: str
    checkpoint: str
    max_files_per_trigger: int | None = None

    def __post_init__(self) -> None:
        self.work = self.work.rstrip("/")

    def _add(self, rows: DataFrame, table: str, epoch: int, *by: str) -> None:
        rows = rows.withColumn("epoch", F.lit(epoch).cast("long"))
        if by:
            rows = rows.hint("rebalance", *by)
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*by, "epoch")
            .parquet(f"{self.work}/{table}")
        )

    def _process(self, batch: DataFrame, epoch: int) -> None:
        judged = batch.withColumn("verdict", page_judgement()["verdict"])
        usable = F.col("verdict").isin(*USABLE_VERDICTS)
        self._add(judged.where(~usable), "quarantine", epoch)
        latest = judged.where(usable).groupBy(*SLOT).agg(F.max(F.struct("fetched_at", "page_id", "status", "body")).alias("_r"))
        latest = latest.select(*SLOT, "_r.*")
        notices = decoded_notices(latest, [*SLOT, "page_id", F.col("fetched_at").alias("landed_at")], PAYLOAD)
        self._add(notices, "notices", epoch, "batch_day")
        self._add(latest.select(*SLOT, "page_id", "fetched_at"), "responses", epoch)

    def start(self, available_now: bool = True) -> StreamingQuery:
        """Land what has arrived since the last run, and then stop, or go on every minute."""
        reader = self.spark.readStream.schema(FEED_PAGES)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        writer = reader.parquet(self.pages).writeStream.foreachBatch(self._process)
        writer = writer.option("checkpointLocation", self.checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()

    def _latest_responses(self) -> DataFrame:
        responses = read_written(self.spark, f"{self.work}/responses", RESPONSES)
        return responses.groupBy(*SLOT).agg(F.max(F.struct("fetched_at", "page_id", "epoch")).alias("_r"))

    def notices(self) -> DataFrame:
        """The landed notices, with the columns that the daily plans read."""
        schema = T.StructType([*PAYLOAD, *[f for f in NOTICES if f.name in (*SLOT, "page_pos", "landed_at")]])
        landed = read_written(self.spark, f"{self.work}/notices", schema.add("page_id", "long").add("epoch", "long"))
        latest = self._latest_responses().select("_r.page_id", "_r.epoch", *SLOT)
        current = landed.join(latest, ["page_id", "epoch", *SLOT], "left_semi")
        number = F.shiftleft("page_id", PLACE_BITS) + F.col("page_pos")
        return current.withColumn("notice_id", number).select(*NOTICES.fieldNames())

    def quarantine(self) -> DataFrame:
        """Every bad response with the verdict on it."""
        return read_written(self.spark, f"{self.work}/quarantine", QUARANTINE)

    def unanswered(self) -> DataFrame:
        """Pages without any usable response so far: how many bad ones, and the verdict on the last."""
        last = F.max_by("verdict", F.struct("fetched_at", "page_id")).alias("last_verdict")
        bad = self.quarantine().groupBy(*SLOT).agg(F.count("*").alias("n_responses"), last)
        return bad.join(self._latest_responses(), list(SLOT), "left_anti")
