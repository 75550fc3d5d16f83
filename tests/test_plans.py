"""Physical plans: filters reach the scan, no Python in the hot path, no cartesian products."""

import contextlib
import io

from tenderflow.plans import daily, reports
from tenderflow.sources.tables import read_table


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_daily_plans_stay_in_the_jvm(spark, sf001):
    notices = read_table(spark, sf001, "notices")
    for df in (daily.opportunities(notices, "2026-11-19"), daily.unique_contacts(notices, "2026-11-19")):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_run_day_filter_is_pushed_to_the_scan(spark, sf001):
    notices = read_table(spark, sf001, "notices")
    plan = _plan(daily.unique_contacts(notices, "2026-11-19"))
    assert "GreaterThanOrEqual(batch_day,2026-11-18)" in plan
    assert "LessThanOrEqual(batch_day,2026-11-18)" in plan
    assert "EqualTo(active,Yes)" in plan


def test_unique_contacts_reads_only_needed_columns(spark, sf001):
    notices = read_table(spark, sf001, "notices")
    plan = _plan(daily.unique_contacts(notices, "2026-11-19"))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas
    for unused in ("description", "resourceLinks", "noticeId", "title:string,solicitation", "uiLink", "archiveDate"):
        assert all(unused not in s for s in schemas), unused


def test_request_cap_uses_a_partial_group_limit(spark, sf001):
    plan = _plan(reports.capped_batches(read_table(spark, sf001, "notices")))
    assert "WindowGroupLimit" in plan
