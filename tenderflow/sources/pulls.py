"""Whole pulls of the paged feed: every page from 0 to the first short one, or nothing.

The feed hands out a posting day in pages of at most ``page_limit`` notices. It
doesn't say which page is the last: that is the first page with fewer notices
than the limit. A busy feed answers with an error, and the page is asked for
again. A pull of which one page was never answered well must not count, since half a
day would look like a quiet one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderflow.schemas import FEED_NOTICE
from tenderflow.sources.feed import USABLE_VERDICTS, decoded_notices, page_judgement

# Answers of a busy feed, after which a page is asked for again, and how often.
BUSY_STATUSES = (502, 503, 504)
MOST_RETRIES = 5
UNANSWERED = "unanswered"


def deciding_replies(replies: DataFrame) -> DataFrame:
    """For each page that was asked for, the reply that decides on it.

    That is the first reply, by time and then id, that isn't a busy one. At most
    ``MOST_RETRIES`` busy ones are passed over; one more decides itself. With
    nothing but busy replies, the last of them decides. Returns ``pull_id``, ``page_no``,
    ``reply_id``, the ``verdict`` on it and ``n``, its number of notices if it is usable.

    Replies are judged where they are read, and the bodies stay there. Only the first
    few replies of a page can decide, so a page with thousands of them doesn't
    gather them in one task.
    """
    judged = replies.select(
        "pull_id",
        "page_no",
        "replied_at",
        "reply_id",
        F.coalesce(F.col("status").isin(*BUSY_STATUSES), F.lit(False)).alias("busy"),
        page_judgement().alias("judgement"),
    )
    in_order = Window.partitionBy("pull_id", "page_no").orderBy("replied_at", "reply_id")
    first = judged.withColumn("attempt", F.row_number().over(in_order)).where(F.col("attempt") <= MOST_RETRIES + 1)
    # Replies that aren't busy come before all busy ones, the earliest first; of busy ones the last counts.
    rank = F.when(F.col("busy"), -F.col("attempt")).otherwise(F.col("attempt") - 2 * (MOST_RETRIES + 1))
    decided = first.groupBy("pull_id", "page_no").agg(F.min_by(F.struct("reply_id", "judgement"), rank).alias("r"))
    return decided.select("pull_id", "page_no", "r.reply_id", "r.judgement.verdict", "r.judgement.n")


def pull_ends(pulls: DataFrame, decided: DataFrame) -> DataFrame:
    """The page at which each pull ends: its first short page, or the first one without a usable answer.

    Returns the columns of ``pulls`` with ``page_no`` and the ``verdict`` on that page, which is
    ``unanswered`` for a page without any reply. A pull is whole if the verdict is usable.

    A full page calls for the next one. So a gap is a page that is called for and has
    no reply, and no task needs all pages of a pull.
    """
    pages = decided.join(pulls.select("pull_id", "page_limit"), "pull_id")
    usable = F.col("verdict").isin(*USABLE_VERDICTS)
    full = usable & (F.col("n") >= F.col("page_limit"))
    no_verdict = F.lit(None).cast("string").alias("verdict")
    called_for = pulls.select("pull_id", F.lit(0).alias("page_no"), no_verdict, F.lit(False).alias("full")).unionByName(
        pages.where(full).select("pull_id", (F.col("page_no") + 1).alias("page_no"), no_verdict, F.lit(False).alias("full"))
    )
    known = pages.select("pull_id", "page_no", "verdict", full.alias("full")).unionByName(called_for)
    states = known.groupBy("pull_id", "page_no").agg(F.max("verdict").alias("verdict"), F.max("full").alias("full"))
    ends = states.where("not full").groupBy("pull_id").agg(F.min(F.struct("page_no", "verdict")).alias("end"))
    return pulls.join(ends, "pull_id").select(
        pulls["*"], "end.page_no", F.coalesce("end.verdict", F.lit(UNANSWERED)).alias("verdict")
    )


def failed_pulls(ends: DataFrame) -> DataFrame:
    """The pulls that must be made again, with the page that failed and why."""
    return ends.where(~F.col("verdict").isin(*USABLE_VERDICTS))


def pulled_notices(replies: DataFrame, decided: DataFrame, ends: DataFrame) -> DataFrame:
    """The notices of all whole pulls, one row for each element of their pages.

    Pages after the last one are ignored. Pulls of the same day and type stay apart, and repeated
    notices stay. An element that is no object gives a row of nulls.
    """
    whole = ends.where(F.col("verdict").isin(*USABLE_VERDICTS))
    whole = whole.select("pull_id", "batch_day", "ptype", F.col("page_no").alias("last_page"))
    read = decided.join(whole, "pull_id").where(F.col("page_no") <= F.col("last_page"))
    pages = replies.select("reply_id", "status", "body").join(
        read.select("reply_id", "pull_id", "batch_day", "ptype", "page_no"), "reply_id"
    )
    return decoded_notices(
        pages.withColumnRenamed("reply_id", "page_id"), ["pull_id", "batch_day", "ptype", "page_no"], FEED_NOTICE
    )
