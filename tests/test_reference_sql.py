"""Every packaged job against its reference SQL on DuckDB, over whole tables."""

import os

import pytest

from compare import rows_of_pandas, rows_of_spark, same_multiset
from conftest import duck_for
from tenderflow.plans import jobs
from tenderflow.plans import reference_sql as sql

CASES = {
    "opportunities": sql.OPPORTUNITIES_SQL,
    "unique_contacts": sql.UNIQUE_CONTACTS_SQL,
    "daily_sync": sql.DAILY_SYNC_SQL,
    "feed_json_sync": sql.FEED_JSON_SYNC_SQL,
    "backfill_sync": sql.BACKFILL_SYNC_SQL,
    "contact_import_definition": sql.CONTACT_IMPORT_DEFINITION_SQL,
    "opportunity_import_definition": sql.OPPORTUNITY_IMPORT_DEFINITION_SQL,
    "opportunities_null_keys_match": sql.OPPORTUNITIES_NULL_KEYS_MATCH_SQL,
    "unique_contacts_null_keys_match": sql.UNIQUE_CONTACTS_NULL_KEYS_MATCH_SQL,
    "join_primary": sql.JOIN_PRIMARY_SQL,
    "join_secondary": sql.JOIN_SECONDARY_SQL,
    "dedup_first": sql.DEDUP_FIRST_SQL,
    "load_counts": sql.LOAD_COUNTS_SQL,
    "resolve_field_ids": sql.RESOLVE_FIELD_IDS_SQL,
    "link_to_contacts": sql.LINK_TO_CONTACTS_SQL,
    "contact_field_mapping": sql.CONTACT_FIELD_MAPPING_SQL,
    "opportunity_field_mapping": sql.OPPORTUNITY_FIELD_MAPPING_SQL,
    "upsert_contacts": sql.UPSERT_CONTACTS_SQL,
    "upsert_opportunities": sql.UPSERT_OPPORTUNITIES_SQL,
    "contact_snapshot_diff": sql.CONTACT_SNAPSHOT_DIFF_SQL,
    "opportunity_snapshot_diff": sql.OPPORTUNITY_SNAPSHOT_DIFF_SQL,
    "contact_upsert_rejects": sql.CONTACT_UPSERT_REJECTS_SQL,
    "target_contact_multi_match": sql.TARGET_CONTACT_MULTI_MATCH_SQL,
    "unlinked_opportunities": sql.UNLINKED_OPPORTUNITIES_SQL,
    "catalog_missing_fields": sql.CATALOG_MISSING_FIELDS_SQL,
    "department_contact_counts": sql.DEPARTMENT_CONTACT_COUNTS_SQL,
    "notice_quality_report": sql.NOTICE_QUALITY_REPORT_SQL,
    "invalid_contact_mentions": sql.INVALID_CONTACT_MENTIONS_SQL,
    "batch_fanout_report": sql.BATCH_FANOUT_REPORT_SQL,
    "repeated_notice_report": sql.REPEATED_NOTICE_REPORT_SQL,
    "refetch_conflicts": sql.REFETCH_CONFLICTS_SQL,
    "late_arrival_report": sql.LATE_ARRIVAL_REPORT_SQL,
    "daily_volume_by_type": sql.DAILY_VOLUME_BY_TYPE_SQL,
    "contact_first_seen": sql.CONTACT_FIRST_SEEN_SQL,
    "solicitation_lifecycle": sql.SOLICITATION_LIFECYCLE_SQL,
    "flatten_struct": sql.FLATTEN_STRUCT_SQL,
    "explode_contacts": sql.EXPLODE_CONTACTS_SQL,
    "conform_schema": sql.CONFORM_SCHEMA_SQL,
    "filter_valid_email": sql.FILTER_VALID_EMAIL_SQL,
    "split_by_role": sql.SPLIT_BY_ROLE_SQL,
    "union_batches": sql.UNION_BATCHES_SQL,
    "stringify": sql.STRINGIFY_SQL,
    "first_name": sql.FIRST_NAME_SQL,
    "last_name": sql.LAST_NAME_SQL,
    "title_case": sql.TITLE_CASE_SQL,
    "notice_feed_scan": sql.NOTICE_FEED_SCAN_SQL,
    "response_unnest": sql.RESPONSE_UNNEST_SQL,
    "paged_feed_scan": sql.PAGED_FEED_SCAN_SQL,
    "feed_page_validation": sql.FEED_PAGE_VALIDATION_SQL,
    "field_catalog_scan": sql.FIELD_CATALOG_SCAN_SQL,
    "filter_posted_window": sql.FILTER_POSTED_WINDOW_SQL,
    "filter_notice_type": sql.FILTER_NOTICE_TYPE_SQL,
    "filter_active": sql.FILTER_ACTIVE_SQL,
    "cap_per_batch": sql.CAP_PER_BATCH_SQL,
    "cap_loss_report": sql.CAP_LOSS_REPORT_SQL,
    "previous_day": sql.PREVIOUS_DAY_SQL,
    "opportunities_by_number_history": sql.OPPORTUNITIES_BY_NUMBER_HISTORY_SQL,
    "feed_gap_report": sql.FEED_GAP_REPORT_SQL,
    "contact_spelling_changes": sql.CONTACT_SPELLING_CHANGES_SQL,
}

_ducks = {}


def _duck(folder):
    if folder not in _ducks:
        _ducks[folder] = duck_for(folder)
    return _ducks[folder]


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sf01, name):
    df = getattr(jobs, name)(spark, sf01)
    got = rows_of_spark(df)
    want = rows_of_pandas(_duck(sf01).execute(CASES[name]).fetchdf(), df.columns)
    ok, msg = same_multiset(got, want)
    assert ok, msg


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name):
    folder = f"{data_root}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no odd-row tables beside the scale folders")
    df = getattr(jobs, name)(spark, folder)
    got = rows_of_spark(df)
    want = rows_of_pandas(_duck(folder).execute(CASES[name]).fetchdf(), df.columns)
    ok, msg = same_multiset(got, want)
    assert ok, msg
