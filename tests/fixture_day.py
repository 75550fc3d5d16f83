"""A small hand-worked day of feed responses, one per notice type.

All names and addresses here are made up for the tests.
"""

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderflow.schemas import FEED_RESPONSE

DAY = dt.date(2020, 12, 21)
RUN_DATE = dt.date(2020, 12, 22)

# Made-up responses (people and mailboxes are invented).
RESPONSES = {
    "r": {"opportunitiesData": [
        {"solicitationNumber": "A1", "department": "D1", "pointOfContact": [
            {"type": "primary", "email": "ann@example.org", "fullName": "ann o'neil"},
            {"type": "secondary", "email": "bob@example.org", "fullName": "BOB SMITH-JONES"}]},
        {"solicitationNumber": "A2", "department": "D2", "extra": 1, "pointOfContact": [
            {"type": "primary", "email": "cy@example.org", "fullName": "cy"}]},
        {"solicitationNumber": "A3", "department": "D3", "pointOfContact": [
            {"type": "primary", "email": "n/a", "fullName": "No Mail"},
            {"type": "secondary", "email": "dee@example.org", "fullName": "Dee Roe"}]},
        {"solicitationNumber": "A4", "department": "D4", "pointOfContact": []}]},
    "p": {"opportunitiesData": [
        {"solicitationNumber": "A1", "department": "D5", "pointOfContact": [
            {"type": "primary", "email": "ann@example.org", "fullName": "Ann Other"}]},
        {"solicitationNumber": "B1", "department": "D6", "pointOfContact": [
            {"type": "primary", "email": "eve@example.org", "fullName": "eve q. adams"}]},
        {"solicitationNumber": "B1", "department": "D7", "pointOfContact": [
            {"type": "primary", "email": "ANN@EXAMPLE.ORG", "fullName": "Lee, Ann"}]}]},
    "o": {"opportunitiesData": [
        {"solicitationNumber": None, "department": "D8", "pointOfContact": [
            {"type": "primary", "email": "fay@example.org", "fullName": "Fay "}]},
        {"solicitationNumber": None, "department": "D9", "pointOfContact": [
            {"type": "primary", "email": "gus@example.org", "fullName": None}]}]},
    "k": {"opportunitiesData": []},
    "s": {"opportunitiesData": []},
    "u": {"opportunitiesData": []},
    "a": {"opportunitiesData": [
        {"solicitationNumber": "C1", "department": "D10", "pointOfContact": [
            {"type": "Primary", "email": "hal@example.org", "fullName": "Hal Poe"}]},
        {"solicitationNumber": "C2", "department": "D11", "pointOfContact": [
            {"type": "primary", "email": "ivy@example.org"},
            {"type": "secondary", "email": "s1@example.org", "fullName": "S One"},
            {"type": "secondary", "email": "s2@example.org", "fullName": "S Two"}]}]},
}


def fixture_pages(spark: SparkSession, responses=None, day: dt.date = DAY) -> DataFrame:
    """The responses as landed feed pages (status 200, one page per type)."""
    responses = responses or RESPONSES
    responses = {
        p: {"opportunitiesData": [{"active": "Yes", **n} for n in body["opportunitiesData"]]}
        for p, body in responses.items()
    }
    rows = [
        (i + 1, day, ptype, 0, dt.datetime(2020, 12, 22, 1, i), 200, json.dumps(body))
        for i, (ptype, body) in enumerate(responses.items())
    ]
    return spark.createDataFrame(
        rows, "page_id long, batch_day date, ptype string, page_no int, fetched_at timestamp, status int, body string"
    )


def fixture_notices(spark: SparkSession, responses=None, day: dt.date = DAY) -> DataFrame:
    """The responses decoded into landed notices, every notice marked active."""
    pages = fixture_pages(spark, responses, day)
    decoded = pages.select(
        "batch_day", "ptype", "page_no", F.posexplode(F.from_json("body", FEED_RESPONSE)["opportunitiesData"]).alias("page_pos", "n")
    )
    fields = [f.name for f in FEED_RESPONSE["opportunitiesData"].dataType.elementType.fields]
    notices = decoded.select(
        F.monotonically_increasing_id().alias("notice_id"),
        "batch_day", "ptype", "page_no", F.col("page_pos").cast("int"),
        *[F.col("n").getField(f).alias(f) for f in fields],
    )
    return notices.withColumn("active", F.lit("Yes"))
