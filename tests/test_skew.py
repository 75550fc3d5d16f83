"""Salted joins give exactly the plain join's rows; heavy hitters are exact."""

import random

from pyspark.sql import functions as F

from compare import same_multiset
from tenderflow.operators.skew import fanout_buckets, heavy_hitters, salted_join


def _sides(spark):
    rnd = random.Random(7)
    # One key holds a third of the left rows and many right rows; others are sparse.
    left = [("hot" if i % 3 == 0 else f"k{rnd.randrange(40)}", i) for i in range(900)]
    right = [("hot" if j % 2 == 0 else f"k{rnd.randrange(60)}", j) for j in range(120)]
    right += [("lonely", 10_000)]
    return (
        spark.createDataFrame(left, "k string, l long"),
        spark.createDataFrame(right, "k string, r long"),
    )


def _stats(left, right):
    nl = left.groupBy("k").agg(F.count(F.lit(1)).alias("nl"))
    nr = right.groupBy("k").agg(F.count(F.lit(1)).alias("nr"))
    return nl.join(nr, "k", "full").fillna(0)


def _rows(df):
    return [tuple(r) for r in df.select("k", "l", "r").collect()]


def test_inner_salted_join_equals_plain_join(spark):
    left, right = _sides(spark)
    buckets = fanout_buckets(_stats(left, right), ["k"], "nl", "nr", "inner", rows_per_task=50)
    assert buckets.where(F.col("k") == "hot").first()["_salt_a"] > 1
    salted = salted_join(left, right, ["k"], "inner", buckets, ["l"], ["r"])
    plain = left.join(right, "k", "inner")
    ok, msg = same_multiset(_rows(salted), _rows(plain))
    assert ok, msg


def test_left_salted_join_keeps_unmatched_rows_once(spark):
    left, right = _sides(spark)
    left = left.unionByName(spark.createDataFrame([("nobody", 5)], "k string, l long"))
    buckets = fanout_buckets(_stats(left, right), ["k"], "nl", "nr", "left", rows_per_task=50)
    assert buckets.where(F.col("_salt_b") != 1).count() == 0
    salted = salted_join(left, right, ["k"], "left", buckets, ["l"], ["r"])
    plain = left.join(right, "k", "left")
    ok, msg = same_multiset(_rows(salted), _rows(plain))
    assert ok, msg
    assert salted.where(F.col("k") == "nobody").count() == 1


def test_every_hot_key_is_split(spark):
    left, right = _sides(spark)
    stats = _stats(left, right)
    buckets = fanout_buckets(stats, ["k"], "nl", "nr", "inner", rows_per_task=1)
    assert buckets.count() == stats.where("nl * nr > 1").count()


def test_heavy_hitters_are_exact(spark):
    rows = [("hot",)] * 3000 + [(f"v{i % 997}",) for i in range(6000)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "v string").repartition(5)
    got = {r.value: (r.n, r.share) for r in heavy_hitters(df, "v", 0.001).collect()}
    total = 9000
    assert got["hot"] == (3000, 3000 / total)
    counts = {}
    for (v,) in rows:
        if v is not None:
            counts[v] = counts.get(v, 0) + 1
    want = {v for v, n in counts.items() if n / total >= 0.001}
    assert set(got) == want
    assert all(abs(share - counts[v] / total) < 1e-12 for v, (_, share) in got.items())


def test_salted_sides_keep_a_fixed_partition_count(spark):
    import contextlib
    import io

    left, right = _sides(spark)
    buckets = fanout_buckets(_stats(left, right), ["k"], "nl", "nr", "inner", rows_per_task=50)
    joined = salted_join(left, right, ["k"], "inner", buckets, ["l"], ["r"])
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        joined.explain()
    plan = out.getvalue()
    # An explicit partition count on (key, bucket) is what run-time coalescing leaves alone.
    assert "RepartitionByExpression" in plan or "REPARTITION_BY_NUM" in plan
    assert "_salt_i" in plan and "_salt_j" in plan


def test_forced_salting_keeps_real_opportunity_rows(spark, sf001):
    from tenderflow.plans import daily
    from tenderflow.sources.tables import read_table

    notices = read_table(spark, sf001, "notices")
    plain = sorted(map(tuple, daily.opportunities(notices, "2026-11-19", rows_per_task=None).collect()), key=repr)
    salted = sorted(map(tuple, daily.opportunities(notices, "2026-11-19", rows_per_task=2).collect()), key=repr)
    assert salted == plain and plain


def test_links_keep_rows_without_an_address_and_of_a_busy_one(spark):
    from tenderflow.operators.upsert import link_to_contacts

    rows = [(f"n{i}", "Busy@x.gov" if i % 2 else None) for i in range(60)] + [("last", "nobody@x.gov")]
    opportunities = spark.createDataFrame(rows, "solicitationNumber string, primary_email string")
    contacts = spark.createDataFrame([("busy@X.gov",), ("BUSY@x.gov",), (None,)], "EmailAddress string")
    linked = {r.solicitationNumber: r.linked_email for r in link_to_contacts(opportunities, contacts).collect()}
    assert linked == {n: "BUSY@x.gov" if e and e.startswith("Busy") else None for n, e in rows}


def _rows_by_task(rows):
    """The most rows of the hot key in one task; all columns are used, so that none is pruned."""
    counts = rows.where("k = 'hot'").groupBy("task").agg(F.count("*").alias("n"), F.max("wide"), F.max("l")).collect()
    assert sum(r.n for r in counts) == 30_000
    return max(r.n for r in counts)


def test_no_task_holds_all_rows_of_a_hot_number(spark):
    from tenderflow.operators.skew import dealt, hot_keys

    # Half of all rows have one number; with broadcasts off, the lookup of hot keys is a shuffled join.
    left = spark.range(60_000, numPartitions=8).selectExpr("if(id % 2 = 0, 'hot', string(id)) AS k", "id AS l", "sha2(string(id), 256) AS wide")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        stats = left.groupBy("k").agg(F.count("*").alias("nl")).withColumn("nr", F.lit(1))
        buckets = fanout_buckets(hot_keys(stats, "nl", 2000), ["k"], "nl", "nr", rows_per_task=2000)
        looked_up = dealt(left, ["k"], buckets, ["l"], "_salt_i", "_salt_j").withColumn("task", F.spark_partition_id())
        assert _rows_by_task(looked_up) < 15_000
        right = left.select("k").distinct().withColumn("r", F.lit(1))
        joined = salted_join(left, right, ["k"], "inner", buckets, ["l"], ["r"])
        assert _rows_by_task(joined.withColumn("task", F.spark_partition_id())) < 15_000
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_first_rows_by_address_do_not_depend_on_splitting(spark, sf001, monkeypatch):
    from tenderflow.plans import daily, notices
    from tenderflow.sources.tables import read_table

    table = read_table(spark, sf001, "notices")
    plain = sorted(map(tuple, daily.dedup_first(table, "2026-11-19").collect()), key=repr)
    monkeypatch.setattr(notices.NoticeFrames.hot_groups, "__defaults__", (1,))
    monkeypatch.setattr(notices.fanout_buckets, "__defaults__", ("inner", 1))
    split = sorted(map(tuple, daily.dedup_first(table, "2026-11-19").collect()), key=repr)
    assert split == plain and plain
