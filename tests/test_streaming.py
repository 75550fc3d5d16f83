"""Streaming loads: resume from the checkpoint, replay safely, end equal to the backfill."""

import datetime as dt

from pyspark.sql import functions as F

from tenderflow.functions.dates import utc_date
from tenderflow.plans import daily, sync
from tenderflow.plans import notices as nm
from tenderflow.schemas import CONTACT_COLUMNS, NOTICES
from tenderflow.sources.snapshots import SnapshotStore
from tenderflow.sources.tables import read_table, table_path
from tenderflow.streaming import DailyContactsStream, IncrementalLoad


def _land(spark, folder, root, parts=3):
    """Split the notices into ``parts`` files by landing date, oldest first."""
    notices = read_table(spark, root, "notices").withColumn("_d", utc_date("landed_at"))
    days = sorted(r._d for r in notices.select("_d").distinct().collect())
    size = -(-len(days) // parts)
    paths = []
    for i in range(parts):
        chunk = notices.where(F.col("_d").isin(days[i * size : (i + 1) * size])).drop("_d")
        path = f"{folder}/part-{i}"
        chunk.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _load(spark, root, scratch, landing):
    return IncrementalLoad(
        spark,
        landing=landing,
        work=f"{scratch}/state",
        checkpoint=f"{scratch}/checkpoint",
        initial_contacts=table_path(root, "target_contacts"),
        initial_opportunities=table_path(root, "target_opportunities"),
        specs=read_table(spark, root, "import_specs"),
        catalog=read_table(spark, root, "field_catalog"),
        max_files_per_trigger=1,
    )


def test_incremental_load_resumes_and_equals_backfill(spark, sf001, scratch):
    staged = _land(spark, f"{scratch}/staged", sf001)
    landing = f"{scratch}/landing"
    # First run sees two files, stops; the third file lands; a new run resumes.
    import shutil

    for p in staged[:2]:
        shutil.copytree(p, f"{landing}/{p.rsplit('/', 1)[1]}")
    _load(spark, sf001, scratch, f"{landing}/*").start().awaitTermination()
    shutil.copytree(staged[2], f"{landing}/part-2")
    resumed = _load(spark, sf001, scratch, f"{landing}/*")
    resumed.start().awaitTermination()
    args = [read_table(spark, sf001, t) for t in ("notices", "target_contacts", "target_opportunities", "import_specs", "field_catalog")]
    batch = sync.backfill_sync(*args, SnapshotStore(spark, f"{scratch}/batch"))
    assert _sorted(resumed.opportunities()) == _sorted(batch.opportunities.select(*resumed.opportunities().columns))
    assert _sorted(resumed.contacts()) == _sorted(batch.contacts.select(*resumed.contacts().columns))


def test_replaying_an_epoch_changes_nothing(spark, sf001, scratch):
    load = _load(spark, sf001, scratch, f"{scratch}/unused")
    notices = read_table(spark, sf001, "notices")
    first = notices.where(F.col("batch_day") <= "2026-11-10")
    load._process(first, 0)
    after_once = (_sorted(load.opportunities()), _sorted(load.contacts()))
    load._process(first, 0)
    assert (_sorted(load.opportunities()), _sorted(load.contacts())) == after_once


def test_daily_contacts_stream_equals_per_day_unique_contacts(spark, sf001, scratch):
    staged = _land(spark, f"{scratch}/landing", sf001)
    stream = DailyContactsStream(spark, f"{scratch}/landing/*", f"{scratch}/state", f"{scratch}/ckpt", 1)
    stream.start().awaitTermination()
    want = nm.unique_contact_rows(daily.frames_for_days(read_table(spark, sf001, "notices")))
    assert len(staged) == 3
    assert _sorted(stream.result()) == _sorted(want.select("batch_day", *CONTACT_COLUMNS))


def test_daily_contacts_before_any_rows_is_empty_with_schema(spark, scratch):
    stream = DailyContactsStream(spark, f"{scratch}/landing", f"{scratch}/state", f"{scratch}/ckpt")
    result = stream.result()
    assert result.count() == 0 and result.columns == ["batch_day", *CONTACT_COLUMNS]


def _notice(k, day, page_pos, number, email, department):
    """A notice made up for the test."""
    contact = {"type": "primary", "email": email, "phone": None, "title": None, "fullName": "Ann Lee"}
    values = {
        "notice_id": k, "batch_day": day, "ptype": "r", "page_no": 0, "page_pos": page_pos, "active": "Yes",
        "solicitationNumber": number, "department": department, "pointOfContact": [contact],
    }
    return tuple(values.get(f.name) for f in NOTICES.fields)


def test_late_notices_correct_the_contacts_of_their_numbers_only(spark, scratch):
    day = dt.date(2026, 11, 2)
    stream = DailyContactsStream(spark, f"{scratch}/landing", f"{scratch}/state", f"{scratch}/ckpt")
    early = [_notice(1, day, 5, "A", "a@example.org", "D1"), _notice(2, day, 6, "B", "b@example.org", "D2")]
    stream._process(spark.createDataFrame(early, NOTICES), 0)
    late = spark.createDataFrame([_notice(3, day, 1, "A", "c@example.org", "D3")], NOTICES)
    for _ in range(2):  # a replay changes nothing
        stream._process(late, 1)
        found = {(r.EmailAddress, r.department) for r in stream.result().collect()}
        assert found == {("a@example.org", "D3"), ("b@example.org", "D2"), ("c@example.org", "D3")}
    written = spark.read.parquet(f"{stream.result_path}/epoch=1")
    assert {r.EmailAddress for r in written.collect()} == {"a@example.org", "c@example.org"}
