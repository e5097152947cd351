"""Jobs over a folder of raw tables.

Each function takes a session and the folder holding ``stg_assets.parquet``,
``dim_employees.parquet`` and ``stg_enrollment.parquet`` and returns the
report as a DataFrame. The jobs only compose operators; the operators hold the
logic, so the same code runs on catalog tables or CSV extracts as well.
"""

from __future__ import annotations

from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.operators import (
    checkins,
    clean,
    distribution,
    finding_totals,
    marts,
    profile,
    pseudonyms,
    reconcile,
    replacement,
    sampling,
    spelling,
)
from assetlens.plans import analysis, refresh
from assetlens.schemas import (
    ACTIVE_STATUSES,
    DEPARTMENTS,
    EMPLOYEE_STATUS_WEIGHTS,
    ENROLLMENT_PROFILE_COLUMNS,
    JOIN_DATE_RANGE,
    STG_ENROLLMENT_SCHEMA,
)
from assetlens.session import scratch_path
from assetlens.sources import csv as csvsrc
from assetlens.sources import catalog, fallback
from assetlens.sources.catalog import replace_table
from assetlens.sources.tables import load_tables
from assetlens.streaming.device_activity import CHECKIN_SCHEMA


def _report_tables(spark: SparkSession, tables_dir: str) -> list[tuple[str, DataFrame]]:
    t = load_tables(spark, tables_dir)
    return [
        ("trf_assets", clean.clean_assets(t.stg_assets)),
        ("stg_enrollment", t.stg_enrollment),
        ("trf_employees", clean.clean_employees(t.dim_employees)),
    ]


def clean_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned asset table, published as the ``trf_assets`` view."""
    df = clean.clean_assets(load_tables(spark, tables_dir).stg_assets)
    df.createOrReplaceTempView("trf_assets")
    return df


def clean_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned roster, published as the ``trf_employees`` view."""
    df = clean.clean_employees(load_tables(spark, tables_dir).dim_employees)
    df.createOrReplaceTempView("trf_employees")
    return df


def normalize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enrollment export with lower-cased column names."""
    return clean.normalize_columns(load_tables(spark, tables_dir).stg_enrollment)


def date_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid date texts of the raw asset and employee tables, written to the
    ``date_quarantine`` table and read back from it."""
    t = load_tables(spark, tables_dir)
    replace_table(spark, "date_quarantine", clean.date_validation_report(t.stg_assets, t.dim_employees))
    return spark.table(catalog.qualified(spark, "date_quarantine"))


def duplicate_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serials and employee ids held by more than one row."""
    t = load_tables(spark, tables_dir)
    return clean.duplicate_key_report(
        [
            ("stg_assets", t.stg_assets, "serial_number"),
            ("stg_enrollment", t.stg_enrollment, "serial_number"),
            ("dim_employees", t.dim_employees, "Employee_ID"),
        ]
    )


def reconcile_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Asset rows paired with enrollment rows of the same serial, unmatched rows kept."""
    t = load_tables(spark, tables_dir)
    return reconcile.reconcile_outer(clean.clean_assets(t.stg_assets), t.stg_enrollment)


def asset_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit fact, published as the ``fct_assets_audit`` view."""
    t = load_tables(spark, tables_dir)
    df = reconcile.asset_audit(clean.clean_assets(t.stg_assets), t.stg_enrollment)
    df.createOrReplaceTempView("fct_assets_audit")
    return df


def audit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many audit rows carry each audit status."""
    t = load_tables(spark, tables_dir)
    return profile.audit_summary(reconcile.asset_audit(clean.clean_assets(t.stg_assets), t.stg_enrollment))


def merge_with_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notebook-style outer merge of assets and enrollment on serial."""
    t = load_tables(spark, tables_dir)
    return reconcile.merge_with_presence(clean.clean_assets(t.stg_assets), t.stg_enrollment)


def _attached(spark: SparkSession, tables_dir: str):
    t = load_tables(spark, tables_dir)
    assets = clean.clean_assets(t.stg_assets)
    employees = clean.clean_employees(t.dim_employees)
    merged = reconcile.merge_with_presence(assets, t.stg_enrollment)
    return t, assets, employees, reconcile.attach_owner(merged, employees, owner_source=assets)


def attach_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged rows with the owner's department, name and status."""
    return _attached(spark, tables_dir)[3]


def _flagged(spark: SparkSession, tables_dir: str, with_virtual: bool = True):
    t, assets, employees, attached = _attached(spark, tables_dir)
    flagged = reconcile.flag_findings(attached, employees if with_virtual else None, user_source=t.stg_enrollment)
    return t, assets, flagged


def missing_enrollment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active assets no enrollment record pairs with."""
    return reconcile.missing_enrollment(_flagged(spark, tables_dir, with_virtual=False)[2])


def ghost_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inactive assets that are still enrolled."""
    return reconcile.ghost_devices(_flagged(spark, tables_dir, with_virtual=False)[2])


def user_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paired rows whose owner and enrolled user differ or are unknown."""
    return reconcile.user_mismatch(_flagged(spark, tables_dir, with_virtual=False)[2])


def virtual_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paired rows whose enrolled user is on no roster row."""
    return reconcile.virtual_employees(_flagged(spark, tables_dir)[2])


def issue_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals and the four findings with percentages of all assets."""
    assets, employees, enrollment = _clean_three(spark, tables_dir)
    departments = finding_totals.totals_by_department(assets, enrollment, employees)
    return profile.issue_summary(assets, enrollment, departments)


def department_investment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Asset count and purchase total per owner department."""
    assets, employees, enrollment = _clean_three(spark, tables_dir)
    return profile.department_investment(finding_totals.totals_by_department(assets, enrollment, employees))


def owner_findings_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four findings counted per owner department."""
    assets, employees, enrollment = _clean_three(spark, tables_dir)
    return profile.owner_findings_by_department(finding_totals.totals_by_department(assets, enrollment, employees))


def issue_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five missing-enrollment and ghost-device rows."""
    return profile.issue_preview(_flagged(spark, tables_dir, with_virtual=False)[2])


def top_priced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most expensive device rows."""
    return profile.top_priced(clean.clean_assets(load_tables(spark, tables_dir).stg_assets))


def status_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of each asset status."""
    return profile.status_value_counts(clean.clean_assets(load_tables(spark, tables_dir).stg_assets))


def schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the three report tables, as the files have them."""
    raw = {name: df for name, df, _ in refresh.raw_extracts(spark, tables_dir)}
    tables = [
        ("trf_assets", clean.clean_assets(raw["stg_assets"])),
        ("stg_enrollment", raw["stg_enrollment"]),
        ("trf_employees", clean.clean_employees(raw["dim_employees"])),
    ]
    return profile.schema_report(spark, tables)


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the three report tables."""
    return profile.row_counts(_report_tables(spark, tables_dir))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of the three report tables."""
    return profile.null_profile(_report_tables(spark, tables_dir))


# Sampling and fault injection. One fixed seed makes every job repeatable.
SEED = 20240611


def _pools(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.enrollment_pools(clean.clean_assets(load_tables(spark, tables_dir).stg_assets))


def enrollment_pools(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Managed devices split into an active and a not-active pool."""
    return _pools(spark, tables_dir)


def union_pools(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two pools appended by column name (the second in reverse column order)."""
    pools = _pools(spark, tables_dir)
    active = pools.where(F.col("pool") == "active")
    inactive = pools.where(F.col("pool") == "not_active")
    return sampling.union_pools(active, inactive.select(*reversed(inactive.columns)))


def seed_depreciation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the asset staging table with seeded depreciation rates and return it."""
    replace_table(spark, "stg_assets", clean.seed_depreciation(load_tables(spark, tables_dir).stg_assets, SEED))
    return spark.table(catalog.qualified(spark, "stg_assets"))


def sample_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly 97% (half to even) of the active pool."""
    active = _pools(spark, tables_dir).where(F.col("pool") == "active")
    return sampling.sample_exact(active, 0.97, SEED)


def split_disjoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """12% of enrollment rows cut into a 'swap' and an 'unknown' group (10:2)."""
    return sampling.split_disjoint(load_tables(spark, tables_dir).stg_enrollment, 0.12, SEED)


def assign_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active assets get an owner drawn uniformly from the roster ids."""
    t = load_tables(spark, tables_dir)
    assigned = sampling.assign_key(
        t.stg_assets, F.col("asset_status").isin(*ACTIVE_STATUSES), t.dim_employees, "Employee_ID", "Assigned_To_ID", SEED
    )
    return assigned.select("asset_id", "asset_status", "Assigned_To_ID")


def fill_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster ids with department, status and join date filled by seeded draws."""
    ids = load_tables(spark, tables_dir).dim_employees.select("Employee_ID")
    (working, w_working), (disabled, w_disabled) = EMPLOYEE_STATUS_WEIGHTS
    return sampling.fill_columns(
        ids,
        [
            ("department", "choice", list(DEPARTMENTS), None),
            ("status", "choice", [working, disabled], [w_working, w_disabled]),
            ("join_date", "date", *JOIN_DATE_RANGE),
        ],
        SEED,
    )


def corrupt_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The split enrollment rows with swapped and unknown users planted."""
    t = load_tables(spark, tables_dir)
    split = sampling.split_disjoint(t.stg_enrollment, 0.12, SEED)
    corrupted = sampling.corrupt_key(split, "group", "Primary_User", t.dim_employees, "Employee_ID", SEED)
    return corrupted.select("serial_number", "original_user", "Primary_User", "group")


def allocate_quota(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrollment rows with MDM attributes re-spread over the table's own distinct
    attribute profiles, each weighted equally."""
    cols = list(ENROLLMENT_PROFILE_COLUMNS)
    spread = sampling.spread_evenly(load_tables(spark, tables_dir).stg_enrollment, cols, SEED)
    return spread.select("serial_number", "Primary_User", *cols)


def inject_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An enrollment feed with planted faults derived from the asset register.

    Device attributes are spread as the current enrollment export has them. The record of which rows were planted with which fault is written as the
    ``planted_faults`` table.
    """
    t = load_tables(spark, tables_dir)
    profiles = sampling.observed_profiles(t.stg_enrollment, ENROLLMENT_PROFILE_COLUMNS)
    feed, planted = sampling.inject_faults(
        clean.clean_assets(t.stg_assets), t.dim_employees, "Employee_ID", SEED, profiles
    )
    replace_table(spark, "planted_faults", planted)
    return feed


def closed_loop_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planted against found fault counts on an injected feed."""
    assets, employees, enrollment = _clean_three(spark, tables_dir)
    profiles = sampling.observed_profiles(enrollment, ENROLLMENT_PROFILE_COLUMNS)
    return analysis.closed_loop_check(spark, assets, employees, SEED, profiles)


def audit_findings_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An exact 5% sample of audit rows per audit status."""
    t = load_tables(spark, tables_dir)
    audit = reconcile.asset_audit(clean.clean_assets(t.stg_assets), t.stg_enrollment)
    return sampling.audit_findings_sample(audit, 0.05, SEED)


# Distribution statistics of purchase prices.


def _prices(spark: SparkSession, tables_dir: str):
    assets = clean.clean_assets(load_tables(spark, tables_dir).stg_assets)
    values = distribution.numeric_values(assets, "purchase_price_usd")
    return assets, values, distribution.value_stats(values)


def price_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-bin equal-width price histogram."""
    _, values, stats = _prices(spark, tables_dir)
    return distribution.histogram(values, stats=stats)


def price_density_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact Gaussian kernel density of prices on 200 points."""
    _, values, stats = _prices(spark, tables_dir)
    return distribution.density_curve(values, stats=stats)


def binned_price_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price density from bin summaries, within 1% of the exact curve's peak."""
    _, values, stats = _prices(spark, tables_dir)
    return distribution.binned_density(values, stats=stats)


def price_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartiles, whiskers and outlier count of prices."""
    assets = clean.clean_assets(load_tables(spark, tables_dir).stg_assets)
    return distribution.box_stats_frame(spark, distribution.box_stats(distribution.numeric_values(assets, "purchase_price_usd")))


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Asset rows priced outside the box-plot whiskers."""
    assets = clean.clean_assets(load_tables(spark, tables_dir).stg_assets)
    box = distribution.box_stats(distribution.numeric_values(assets, "purchase_price_usd"))
    rows = distribution.outlier_rows(assets, "purchase_price_usd", box["whisker_lo"], box["whisker_hi"])
    return rows.select("asset_id", "serial_number", "device_category", "purchase_price_usd")


def approx_price_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price quartiles from a mergeable sketch, rank error at most n / 10,000."""
    assets = clean.clean_assets(load_tables(spark, tables_dir).stg_assets)
    return distribution.approx_quartiles(distribution.numeric_values(assets, "purchase_price_usd"))


# Dashboard tables.

AS_OF = "2027-01-01"
SILENT_SINCE = "2026-12-02 00:00:00"


def _clean_three(spark: SparkSession, tables_dir: str):
    t = load_tables(spark, tables_dir)
    return clean.clean_assets(t.stg_assets), clean.clean_employees(t.dim_employees), t.stg_enrollment


def _mart(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    assets, employees, enrollment = _clean_three(spark, tables_dir)
    return refresh.write_mart(spark, name, refresh.mart_builders(assets, employees, enrollment, AS_OF)[name]())


def mart_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overview row of the first dashboard page."""
    return _mart(spark, tables_dir, "mart_overview")


def mart_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit outcomes within each device category."""
    return _mart(spark, tables_dir, "mart_audit")


def mart_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory by category, manufacturer and age."""
    return _mart(spark, tables_dir, "mart_lifecycle")


def mart_enrollment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit discrepancies by MDM configuration."""
    return _mart(spark, tables_dir, "mart_enrollment")


def mart_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assets and cost per department and employee."""
    return _mart(spark, tables_dir, "mart_assignment")


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild all five dashboard tables."""
    assets, employees, enrollment = _clean_three(spark, tables_dir)
    return refresh.dashboard_refresh(spark, assets, employees, enrollment, AS_OF)


# Catalog refresh and reports.


def staging_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the three raw extracts into catalog staging tables."""
    return catalog.staging_refresh(spark, refresh.extracts_in_turn(spark, tables_dir))


def publish_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load staging, then publish the cleaning and audit views."""
    catalog.staging_refresh(spark, refresh.extracts_in_turn(spark, tables_dir))
    return refresh.publish_views(spark)


def inventory_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema, row and NULL counts of the report tables, then audit counts; printed as text too."""
    tables = _report_tables(spark, tables_dir)
    audit = reconcile.asset_audit(tables[0][1], tables[1][1])
    report = refresh.inventory_report(tables, audit)
    print(refresh.format_inventory_report(report))
    return report


def elt_refresh_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole refresh from the raw extracts; returns the audit counts."""
    return refresh.elt_refresh_run(spark, tables_dir, seed=SEED)


def data_quality_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The data-quality run over catalog views published from the folder."""
    assets, employees, enrollment = _clean_three(spark, tables_dir)
    assets.createOrReplaceTempView("trf_assets")
    employees.createOrReplaceTempView("trf_employees")
    enrollment.createOrReplaceTempView("stg_enrollment")
    frames, source = fallback.source_fallback(spark, tables_dir)
    return analysis.data_quality_analysis(spark, frames, source)


def csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enrollment table written as header CSV into a fresh folder, read back."""
    target = scratch_path(spark, "enrollment-csv")
    csvsrc.csv_sink(load_tables(spark, tables_dir).stg_enrollment, target, list(STG_ENROLLMENT_SCHEMA.fieldNames()))
    return csvsrc.csv_scan(spark, target, STG_ENROLLMENT_SCHEMA)


def serial_near_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrollment serials that match an asset only after trimming and upper-casing."""
    t = load_tables(spark, tables_dir)
    return reconcile.serial_near_matches(clean.clean_assets(t.stg_assets), t.stg_enrollment)


def disabled_owner_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active devices still assigned to employees marked Disabled."""
    t = load_tables(spark, tables_dir)
    return reconcile.disabled_owner_assets(clean.clean_assets(t.stg_assets), clean.clean_employees(t.dim_employees))


def warranty_expiry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active assets whose warranty or support has ended or ends within 90 days, by category and campus."""
    assets = clean.clean_assets(load_tables(spark, tables_dir).stg_assets)
    return marts.warranty_expiry(assets, AS_OF)


def multi_device_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owners holding two or more active devices of one category."""
    t = load_tables(spark, tables_dir)
    return reconcile.multi_device_owners(clean.clean_assets(t.stg_assets), clean.clean_employees(t.dim_employees))


def replacement_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active assets reaching end of life in each of the next eight quarters, by category."""
    assets = clean.clean_assets(load_tables(spark, tables_dir).stg_assets)
    return marts.replacement_forecast(assets, AS_OF)


def depreciation_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depreciation and book value per device category and year, up to the last full year."""
    assets = clean.clean_assets(load_tables(spark, tables_dir).stg_assets)
    return marts.depreciation_schedule(assets, int(AS_OF[:4]) - 1)


def _checkins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(CHECKIN_SCHEMA).parquet(f"{tables_dir.rstrip('/')}/mdm_checkins.parquet")


def device_custody_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who used each device from when to when, by its check-ins."""
    return checkins.device_custody_history(_checkins(spark, tables_dir))


def last_seen_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active computers silent for the 30 days before the reporting date, and inactive devices still seen in them."""
    assets = clean.clean_assets(load_tables(spark, tables_dir).stg_assets)
    return checkins.last_seen_audit(assets, _checkins(spark, tables_dir), SILENT_SINCE)


def second_session_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active devices per campus and department, read in another session from the published views."""
    catalog.staging_refresh(spark, islice(refresh.extracts_in_turn(spark, tables_dir), 2))
    refresh.publish_cleaning_views(spark)
    reader = spark.newSession()
    return marts.active_devices_by_department(
        *[reader.table(catalog.qualified(spark, view)) for view in ("trf_assets", "trf_employees")]
    )


def owner_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owners the register should name, judged by who signed in on each device in the last 30 days."""
    assets, employees, _ = _clean_three(spark, tables_dir)
    return checkins.owner_corrections(assets, employees, _checkins(spark, tables_dir), SILENT_SINCE)


def eol_replacement_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices in stock assigned to the users of devices past their end of life."""
    return replacement.eol_replacement_plan(clean.clean_assets(load_tables(spark, tables_dir).stg_assets), AS_OF)


def audit_after_spelling_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assets whose audit outcome changes once misspelled serials, ids and codes are repaired."""
    assets, _, enrollment = _clean_three(spark, tables_dir)
    return spelling.audit_after_spelling_repair(assets, enrollment)


def pseudonymized_audit_export(spark: SparkSession, tables_dir: str, secret: str) -> DataFrame:
    """The audit without original serials and employee ids, written as table ``audit_export`` and read back."""
    assets, _, enrollment = _clean_three(spark, tables_dir)
    replace_table(spark, "audit_export", pseudonyms.pseudonymized_audit(reconcile.asset_audit(assets, enrollment), secret))
    return spark.table(catalog.qualified(spark, "audit_export"))
