"""Jobs compared row for row with independent SQL over the same tables."""

from __future__ import annotations

import pytest

from assetlens.plans import audit_sql, jobs
from tests.conftest import assert_same_rows, duck, tables_dir

CASES = [
    ("clean_assets", audit_sql.CLEAN_ASSETS_SQL),
    ("clean_employees", audit_sql.CLEAN_EMPLOYEES_SQL),
    ("normalize_columns", audit_sql.NORMALIZED_ENROLLMENT_SQL),
    ("date_validation_report", audit_sql.INVALID_DATES_SQL),
    ("duplicate_key_report", audit_sql.DUPLICATE_KEYS_SQL),
    ("reconcile_outer", audit_sql.RECONCILE_OUTER_SQL),
    ("asset_audit", audit_sql.ASSET_AUDIT_SQL),
    ("audit_summary", audit_sql.AUDIT_STATUS_COUNTS_SQL),
    ("merge_with_presence", audit_sql.MERGE_WITH_PRESENCE_SQL),
    ("attach_owner", audit_sql.ATTACH_OWNER_SQL),
    ("missing_enrollment", audit_sql.MISSING_ENROLLMENT_SQL),
    ("ghost_devices", audit_sql.GHOST_DEVICES_SQL),
    ("user_mismatch", audit_sql.USER_MISMATCH_SQL),
    ("virtual_employees", audit_sql.VIRTUAL_EMPLOYEES_SQL),
    ("issue_summary", audit_sql.ISSUE_SUMMARY_SQL),
    ("department_investment", audit_sql.DEPARTMENT_INVESTMENT_SQL),
    ("owner_findings_by_department", audit_sql.OWNER_FINDINGS_SQL),
    ("issue_preview", audit_sql.ISSUE_PREVIEW_SQL),
    ("top_priced", audit_sql.TOP_PRICED_SQL),
    ("status_value_counts", audit_sql.STATUS_VALUE_COUNTS_SQL),
    ("row_counts", audit_sql.ROW_COUNTS_SQL),
    ("null_profile", audit_sql.NULL_PROFILE_SQL),
    ("depreciation_schedule", audit_sql.DEPRECIATION_SCHEDULE_SQL),
    ("device_custody_history", audit_sql.DEVICE_CUSTODY_SQL),
    ("last_seen_audit", audit_sql.LAST_SEEN_SQL),
    ("second_session_report", audit_sql.ACTIVE_BY_DEPARTMENT_SQL),
    ("owner_corrections", audit_sql.OWNER_CORRECTIONS_SQL),
    ("eol_replacement_plan", audit_sql.EOL_REPLACEMENT_SQL),
    ("audit_after_spelling_repair", audit_sql.SPELLING_REPAIR_SQL),
]

MORE_CASES = [
    ("enrollment_pools", audit_sql.POOLS_SQL),
    ("union_pools", audit_sql.POOLS_SQL),
    ("csv_sink", audit_sql.CSV_ENROLLMENT_SQL),
    ("mart_overview", audit_sql.MART_OVERVIEW_SQL),
    ("mart_audit", audit_sql.MART_AUDIT_SQL),
    ("mart_lifecycle", audit_sql.MART_LIFECYCLE_SQL),
    ("mart_enrollment", audit_sql.MART_ENROLLMENT_SQL),
    ("mart_assignment", audit_sql.MART_ASSIGNMENT_SQL),
    ("dashboard_refresh", audit_sql.DASHBOARD_ROWS_SQL),
    ("staging_refresh", audit_sql.STAGING_ROWS_SQL),
    ("publish_views", audit_sql.PUBLISHED_ROWS_SQL),
    ("elt_refresh_run", audit_sql.AUDIT_STATUS_COUNTS_SQL),
    ("data_quality_analysis", audit_sql.ISSUE_SUMMARY_SQL),
    ("price_histogram", audit_sql.PRICE_HISTOGRAM_SQL),
    ("price_density_curve", audit_sql.PRICE_DENSITY_SQL),
    ("price_box_stats", audit_sql.PRICE_BOX_SQL),
    ("price_outliers", audit_sql.PRICE_OUTLIERS_SQL),
    ("schema_report", audit_sql.SCHEMA_REPORT_SQL),
    ("inventory_report", audit_sql.INVENTORY_REPORT_SQL),
    ("serial_near_matches", audit_sql.SERIAL_NEAR_MATCHES_SQL),
    ("disabled_owner_assets", audit_sql.DISABLED_OWNER_ASSETS_SQL),
    ("warranty_expiry", audit_sql.WARRANTY_EXPIRY_SQL),
    ("multi_device_owners", audit_sql.MULTI_DEVICE_OWNERS_SQL),
    ("replacement_forecast", audit_sql.REPLACEMENT_FORECAST_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, sql):
    d = tables_dir(folder)
    assert_same_rows(getattr(jobs, name)(spark, d), duck(d), sql)


@pytest.mark.parametrize("name,sql", MORE_CASES, ids=[c[0] for c in MORE_CASES])
def test_more_jobs_match_sql(spark, name, sql):
    d = tables_dir("odd")
    assert_same_rows(getattr(jobs, name)(spark, d), duck(d), sql)
