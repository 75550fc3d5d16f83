"""Estimates against exact counts."""

from pyspark.sql import functions as F

from tenderflow.plans import reports
from tenderflow.schemas import REQUESTED_PTYPES
from tenderflow.sources.tables import read_table


def test_estimated_contacts_are_within_five_percent(spark, sf01):
    notices = read_table(spark, sf01, "notices")
    kept = notices.where((F.col("active") == "Yes") & F.col("ptype").isin(*REQUESTED_PTYPES))
    mentions = kept.select("batch_day", F.explode("pointOfContact").alias("c")).where("c.type = 'primary' and c.email like '%@%'")
    exact = {r.batch_day: r.n for r in mentions.groupBy("batch_day").agg(F.countDistinct(F.lower("c.email")).alias("n")).collect()}
    found = {r.batch_day: r.est_distinct for r in reports.approx_distinct_contacts_daily(notices).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[d] - n) <= 0.05 * n for d, n in exact.items())
