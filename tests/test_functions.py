"""Column functions against their plain-Python definitions."""

import datetime as dt
import json
import random

from tenderflow.functions.dates import previous_day, utc_date, window_text
from tenderflow.functions.records import json_record, stringify
from tenderflow.functions.text import first_name, has_at_sign, last_name, title_case

_ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ  '-.,0123456789éÉüÜñÑøØçÇ中文"


def _random_texts(n, seed=11):
    rnd = random.Random(seed)
    return [("".join(rnd.choice(_ALPHABET) for _ in range(rnd.randrange(0, 14))),) for _ in range(n)]


def test_title_case_matches_word_title_casing(spark):
    texts = _random_texts(3000) + [("o'neil",), ("SMITH-JONES",), ("ÉLAN",), ("eve q. adams",), ("",)]
    df = spark.createDataFrame(texts, "s string").select("s", title_case("s").alias("t"))
    for s, t in df.collect():
        assert t == s.title(), (s, t)


def test_title_case_is_idempotent_and_keeps_null(spark):
    df = spark.createDataFrame(_random_texts(500) + [(None,)], "s string")
    once = df.select(title_case("s").alias("t"))
    twice = once.select("t", title_case("t").alias("tt")).collect()
    assert all(r.t == r.tt for r in twice)


def test_names_split_on_single_spaces(spark):
    cases = [
        ("ann o neil", "Ann", "Neil"),
        ("Lee, Ann", "Lee,", "Ann"),
        ("cy", "Cy", "Cy"),
        (" lead", "", "Lead"),
        ("trail ", "Trail", ""),
        ("tab\there", "Tab\tHere", "Tab\tHere"),
        (None, None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "n string")
    got = df.select(first_name("n").alias("f"), last_name("n").alias("l")).collect()
    assert [(r.f, r.l) for r in got] == [(c[1], c[2]) for c in cases]


def test_email_test_is_an_at_sign(spark):
    values = ["a@b", "@", " x@y ", "a@b,c@d", None, "", "n/a", "none"]
    df = spark.createDataFrame([(v,) for v in values], "e string")
    assert [r.ok for r in df.select(has_at_sign("e").alias("ok")).collect()] == [True] * 4 + [False] * 4


def test_json_records_keep_nulls_and_unicode(spark):
    df = spark.createDataFrame([("Zoë 中", None), (None, "x\"y")], "a string, b string")
    texts = [r.j for r in df.select(json_record(["a", "b"]).alias("j")).collect()]
    assert [json.loads(t) for t in texts] == [{"a": "Zoë 中", "b": None}, {"a": None, "b": 'x"y'}]


def test_stringify_writes_token_for_nulls_only(spark):
    df = spark.createDataFrame([(1, None, ""), (2, "v", None)], "i long, a string, b string")
    assert [tuple(r) for r in stringify(df, "nan").collect()] == [("1", "nan", ""), ("2", "v", "nan")]


def test_dates_are_utc_and_month_day_year(spark):
    ts = dt.datetime(2026, 11, 10, 23, 30, tzinfo=dt.timezone.utc)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = (
            spark.createDataFrame([(ts,)], "ts timestamp")
            .select(utc_date("ts").alias("d"))
            .select("d", previous_day("d").alias("p"), window_text(previous_day("d")).alias("w"))
            .first()
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (row.d, row.p, row.w) == (dt.date(2026, 11, 10), dt.date(2026, 11, 9), "11/09/2026")


def test_command_line_lists_every_packaged_job():
    from tenderflow.__main__ import job_names

    names = job_names()
    assert "unique_contacts" in names and "daily_sync" in names and len(names) >= 60
