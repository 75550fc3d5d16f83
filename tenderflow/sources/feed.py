"""Landed feed responses: choosing the fetch to use, validating and decoding it.

Each row of the page table is one fetched response for a page slot
``(batch_day, ptype, page_no)``. A slot may be fetched several times (retries
after errors, refetches); the latest fetch is the one a run reads. A bad
response must never pass for an empty day, so decoding fails the job when any
used response is not a usable notice page.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenderflow.operators.filters import posted_window
from tenderflow.operators.reshape import conform_schema, flatten_struct, underscored
from tenderflow.schemas import FEED_NOTICE, NOTICE_TEXT_FIELDS, REQUESTED_PTYPES

SLOT = ("batch_day", "ptype", "page_no")

USABLE_VERDICTS = ("ok", "empty")

# A number with a fraction or an exponent, which a parser would write in another way.
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:[.][0-9]+)?(?:[eE][-+]?[0-9]+)?"
_ALTERED_NUMBER = r"[:,\[]\s*-?[0-9]+[.eE]"


def _numbers_quoted(body: Column) -> Column:
    """A response with its numbers as strings, so that their digits stay as they were sent.

    Control characters stand for escaped signs meanwhile; valid JSON has none of them.
    """
    escapes = [("\\\\", "\x01"), ('\\"', "\x02")]
    text = body
    for escaped, mark in escapes:
        text = F.replace(text, F.lit(escaped), F.lit(mark))
    # Every second part stands in quotes.
    parts = F.transform(
        F.split(text, '"'), lambda part, i: F.when(i % 2 == 1, part).otherwise(F.regexp_replace(part, _NUMBER, '"$0"'))
    )
    text = F.array_join(parts, '"')
    for escaped, mark in escapes:
        text = F.replace(text, F.lit(mark), F.lit(escaped))
    return F.when(body.rlike(_ALTERED_NUMBER) & ~body.rlike("[\x01\x02]"), text).otherwise(body)


def _read(status: Column, body: Column, element: str) -> Column:
    """A response as an array with its object, whose notice array is read as elements of a type.

    The body is parsed as the only element of an array, so that text after its object
    counts as broken. What can't be read as the type is null.
    """
    parsed = F.try_parse_json(F.concat(F.lit("["), _numbers_quoted(body), F.lit("]")))
    whole = F.try_variant_get(parsed, "$", f"array<struct<opportunitiesData:array<{element}>>>")
    return F.when(status == 200, whole)


def _verdict(status: Column, read: Column) -> Column:
    data = F.get(read, 0)["opportunitiesData"]
    return (
        F.when(status.isNull() | (status != 200), F.lit("error_status"))
        .when(read.isNull() | (F.size(read) != 1) | F.get(read, 0).isNull(), F.lit("malformed"))
        .when(data.isNull(), F.lit("no_data"))
        .when(F.size(data) == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a costly value, which is computed once however often it occurs there."""
    return F.get(F.transform(F.array(value), use), 0)


def page_judgement(status: Column | str = "status", body: Column | str = "body") -> Column:
    """The verdict on a response, and how many elements a usable one has, as ``verdict`` and ``n``.

    Verdicts are error_status, malformed, no_data, empty and ok.
    """
    status = F.col(status) if isinstance(status, str) else status
    body = F.col(body) if isinstance(body, str) else body

    def judge(read: Column) -> Column:
        n = F.size(F.get(read, 0)["opportunitiesData"])
        verdict = _verdict(status, read)
        return F.struct(verdict.alias("verdict"), F.when(verdict.isin(*USABLE_VERDICTS), n).alias("n"))

    # Only the length matters here, so the elements are read as the smallest type.
    return _once(_read(status, body, "boolean"), judge)


def page_verdict(status: Column | str = "status", body: Column | str = "body") -> Column:
    """Classify a response: error_status, malformed, no_data, empty or ok."""
    return page_judgement(status, body)["verdict"]


def _latest_order() -> Column:
    return F.struct(F.col("fetched_at"), F.col("page_id"))


def notice_feed_scan(
    pages: DataFrame,
    ptypes: Sequence[str] = REQUESTED_PTYPES,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
) -> DataFrame:
    """The latest fetch of every page slot of the requested types (and days).

    The latest fetch has the greatest ``fetched_at``, then ``page_id``. It is
    picked with a ``max`` over an ordered struct, which Spark pre-aggregates
    before the shuffle, so a slot fetched many times costs one row per task.
    """
    cond = F.col("ptype").isin(list(ptypes))
    if start is not None or end is not None:
        cond = cond & posted_window(start, end)
    latest = (
        pages.where(cond)
        .groupBy(*SLOT)
        .agg(F.max(F.struct("fetched_at", "page_id", "status", "body")).alias("_f"))
    )
    return latest.select(
        *SLOT,
        F.col("_f.page_id").alias("page_id"),
        F.col("_f.fetched_at").alias("fetched_at"),
        F.col("_f.status").alias("status"),
        F.col("_f.body").alias("body"),
    )


def feed_page_validation(pages: DataFrame) -> DataFrame:
    """One verdict per fetched response, with whether it is its slot's latest.

    Bodies are judged where they are read; only the verdict and a few ids
    travel through the shuffle that finds each slot's latest fetch.
    """
    verdicts = pages.select(
        *SLOT,
        "page_id",
        "fetched_at",
        page_judgement().alias("judgement"),
    ).select(*SLOT, "page_id", "fetched_at", "judgement.verdict", F.col("judgement.n").alias("n_notices"))
    latest = verdicts.groupBy(*SLOT).agg(F.max(_latest_order()).alias("_latest"))
    judged = verdicts.join(latest, list(SLOT), "inner").select(
        "page_id",
        "verdict",
        "n_notices",
        (_latest_order() == F.col("_latest")).alias("latest"),
    )
    return judged.select(
        "page_id",
        "verdict",
        "n_notices",
        "latest",
        (F.col("latest") & ~F.col("verdict").isin(*USABLE_VERDICTS)).alias("blocking"),
    )


def quarantine_pages(verdicts: DataFrame, folder: str) -> None:
    """Write the verdicts of all unusable responses into a new folder, to be looked at later."""
    verdicts.where(~F.col("verdict").isin(*USABLE_VERDICTS)).write.mode("errorifexists").parquet(folder)


def bad_used_pages(used: DataFrame) -> DataFrame:
    """The used fetches whose response is not a usable notice page."""
    return used.withColumn("verdict", page_verdict()).where(
        ~F.col("verdict").isin(*USABLE_VERDICTS)
    )


def check_used_pages(used: DataFrame) -> None:
    """Fail on the driver, before anything is written, if a used response is bad."""
    bad = bad_used_pages(used).select(*SLOT, "page_id", "verdict").limit(5).collect()
    if bad:
        shown = ", ".join(
            f"{r.batch_day}/{r.ptype}/page {r.page_no} (fetch {r.page_id}: {r.verdict})" for r in bad
        )
        raise ValueError(f"bad feed responses in the run's window: {shown}")


def response_unnest(used: DataFrame) -> DataFrame:
    """Decode used responses into one nested notice per array element.

    ``page_pos`` is the element's 0-based index. Keys are read by exact name;
    absent keys and JSON nulls read as null, unknown keys are dropped. Notices and
    contacts are decoded one by one: an element that is not an object gives a
    row (or a contact) of nulls and leaves its neighbours alone. Any bad used
    response fails the job when the result is evaluated.
    """
    return decoded_notices(used, list(SLOT), FEED_NOTICE)


def decoded_notices(pages: DataFrame, keep: list[str | Column], fields: T.StructType) -> DataFrame:
    """The notices of pages: the columns ``keep`` of their page, their 0-based ``page_pos`` and their ``fields``.

    Fails on a bad response.
    """

    def usable(read: Column) -> Column:
        verdict = _verdict(F.col("status"), read)
        message = F.concat(F.lit("bad feed response "), F.col("page_id").cast("string"), F.lit(": "), verdict)
        return F.when(verdict.isin(*USABLE_VERDICTS), F.get(read, 0)["opportunitiesData"]).otherwise(F.raise_error(message))

    data = _once(_read(F.col("status"), F.col("body"), fields.simpleString()), usable)
    elements = pages.select(*keep, F.posexplode(data).alias("page_pos", "_notice"))
    place = F.col("page_pos").cast("int").alias("page_pos")
    return elements.select(*[c for c in elements.columns if c not in ("page_pos", "_notice")], place, "_notice.*")


def as_landed_notices(decoded: DataFrame) -> DataFrame:
    """Give decoded feed notices the landing envelope the daily plans expect.

    Feed positions ``(page_no, page_pos)`` are unique within a batch, so the
    landing id is left null.
    """
    return decoded.withColumn("notice_id", F.lit(None).cast("long"))


# Flat notice schema: the 17 columns with the address flattened.
FLAT_NOTICE_COLUMNS = (
    *NOTICE_TEXT_FIELDS,
    "officeAddress_zipcode",
    "officeAddress_city",
    "officeAddress_state",
    "uiLink",
)


def conform_notices(decoded: DataFrame) -> DataFrame:
    """Decoded notices forced onto the fixed 17-column notice schema (flat)."""
    flat = flatten_struct(decoded.drop("pointOfContact"), ["officeAddress"], underscored)
    envelope = [
        ("batch_day", T.DateType()),
        ("ptype", T.StringType()),
        ("page_no", T.IntegerType()),
        ("page_pos", T.IntegerType()),
    ]
    return conform_schema(flat, envelope + [(c, T.StringType()) for c in FLAT_NOTICE_COLUMNS])
