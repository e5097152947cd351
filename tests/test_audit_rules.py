"""Hand-made rows that reach every audit rule and every NULL case of the findings.

The rows are invented for the test: serials S01..S15 and employee ids NV-1..NV-4.
"""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from assetlens.operators import clean, distribution, finding_totals, profile, reconcile
from assetlens.schemas import DIM_EMPLOYEES_SCHEMA, STG_ASSETS_SCHEMA, STG_ENROLLMENT_SCHEMA

# asset_id, serial, category, status, owner, price
ASSETS = [
    ("D01", "S01", "Laptop", "In_Use", "NV-1", 1000.0),
    ("D02", "S02", "Laptop", "In_Use", "NV-1", 1200.0),
    ("D03", "S03", "Desktop", "Under_Maintenance", "NV-2", 800.0),
    ("D04", "S04", "Laptop", "In_Use", "NV-3", 900.0),
    ("D05", "S05", "Server", "In_Use", "NV-3", 9000.0),
    ("D06", "S06", "Laptop", "Retired", None, 500.0),
    ("D07", "S07", "Laptop", "Retired", None, 400.0),
    ("D08", "S08", "Laptop", "Lost", None, 700.0),
    ("D09", "S09", "IoT", "In_Storage", None, 100.0),
    ("D10", "S10", "Laptop", "In_Use", None, 1100.0),
    ("D11", "S11", "Desktop", None, None, 600.0),
    ("D12", "S12", None, "In_Use", "NV-4", 300.0),
    ("D13", "S13", "Laptop", "In_Use", "NV-2", None),
    ("D14", None, "Laptop", "In_Use", "NV-1", 1200.0),
    ("D15", "S15", "Server", "In_Use", "NV-3", 5000.0),
]
# serial, enrolled user
ENROLLMENTS = [
    ("S01", "NV-1"), ("S02", "NV-2"), ("S03", "NV-999"), ("S06", None), ("S09", "NV-1"),
    ("S10", None), ("S11", None), ("S13", None), ("S15", "NV-3"), ("S99", "NV-2"),
]
EMPLOYEES = [("NV-1", "IT", "Working"), ("NV-2", " IT ", "Working"), ("NV-3", "HR", "Disabled"), ("NV-4", None, "Working")]

EXPECTED_LABELS = {
    "S01": "Healthy", "S02": "Mismatch User", "S03": "Mismatch User", "S04": "Missing Enrollment (Active Device)",
    "S05": "Out Of Enrollment Scope", "S06": "Ghost Device", "S07": "Out Of Enrollment Scope",
    "S08": "Healthy (Asset in Storage)", "S09": "Ghost Device", "S10": "Healthy", "S11": "Healthy (Asset in Storage)",
    "S12": "Missing Enrollment (Active Device)", "S13": "Mismatch User", None: "Unknown Asset (Enrollment only)",
    "S15": "Out Of Enrollment Scope", "S99": "Unknown Asset (Enrollment only)",
}


def asset_rows(rows):
    out = []
    for asset_id, serial, cat, status, owner, price in rows:
        rec = dict.fromkeys(STG_ASSETS_SCHEMA.fieldNames())
        rec.update(asset_id=asset_id, serial_number=serial, device_category=cat, asset_status=status,
                   Assigned_To_ID=owner, purchase_price_usd=price, purchase_date="2021-03-04")
        out.append(tuple(rec[c] for c in STG_ASSETS_SCHEMA.fieldNames()))
    return out


@pytest.fixture()
def frames(spark):
    assets = spark.createDataFrame(asset_rows(ASSETS), STG_ASSETS_SCHEMA)
    enrollment = spark.createDataFrame(
        [(s, u, "Azure AD Join", False, "Assigned", "Assigned", "Windows 11") for s, u in ENROLLMENTS],
        STG_ENROLLMENT_SCHEMA,
    )
    employees = spark.createDataFrame(
        [(i, f"Name {i}", d, "Staff", "2020-01-01", s) for i, d, s in EMPLOYEES], DIM_EMPLOYEES_SCHEMA
    )
    return clean.clean_assets(assets), enrollment, clean.clean_employees(employees)


def labels(audit):
    return Counter(r["audit_status"] for r in audit.collect())


def test_every_rule_gets_its_label(frames):
    assets, enrollment, _ = frames
    audit = reconcile.asset_audit(assets, enrollment).collect()
    assert len(audit) == 16
    for row in audit:
        serial = row["serial_number"]
        if serial is None:
            assert row["audit_status"] == EXPECTED_LABELS[None]
        else:
            assert row["audit_status"] == EXPECTED_LABELS[serial], serial


def test_audit_summary_counts(frames):
    assets, enrollment, _ = frames
    got = {r["audit_status"]: r["count"] for r in profile.audit_summary(reconcile.asset_audit(assets, enrollment)).collect()}
    assert got == {
        "Mismatch User": 3, "Out Of Enrollment Scope": 3, "Healthy": 2, "Missing Enrollment (Active Device)": 2,
        "Ghost Device": 2, "Healthy (Asset in Storage)": 2, "Unknown Asset (Enrollment only)": 2,
    }


def _flagged(assets, enrollment, employees, **opts):
    merged = reconcile.merge_with_presence(assets, enrollment, **opts)
    return reconcile.flag_findings(reconcile.attach_owner(merged, employees, **opts), employees, **opts)


def test_issue_summary_and_departments(frames):
    assets, enrollment, employees = frames
    departments = finding_totals.totals_by_department(assets, enrollment, employees)
    summary = {r["issue"]: (r["count"], r["pct"]) for r in profile.issue_summary(assets, enrollment, departments).collect()}
    assert summary["Missing Enrollment"] == (4, 26.7)
    assert summary["Ghost Devices"] == (2, 13.3)
    assert summary["Mismatch User"] == (7, None)
    assert summary["Virtual Employee"] == (5, None)
    assert summary["Total Assets Evaluated"] == (15, None)
    assert summary["Total Enrollment Records"] == (10, None)
    depts = {r["department"]: (r["asset_count"], r["total_investment_usd"]) for r in profile.department_investment(departments).collect()}
    assert depts == {"IT": (4, 4200.0), "HR": (3, 14900.0)}


def test_profiles_of_hand_made_rows(frames):
    assets, _, _ = frames
    nulls = {r["column_name"]: r["null_count"] for r in profile.null_profile([("trf_assets", assets)]).collect()}
    assert (nulls["Assigned_To_ID"], nulls["serial_number"], nulls["device_category"]) == (6, 1, 1)
    assert (nulls["asset_status"], nulls["purchase_price_usd"]) == (1, 1)
    counts = {r["asset_status"]: r["count"] for r in profile.status_value_counts(assets).collect()}
    assert counts == {"In_Use": 9, "Retired": 2, "Under_Maintenance": 1, "Lost": 1, "In_Storage": 1}
    assert [r["asset_id"] for r in profile.top_priced(assets).collect()] == ["D05", "D15", "D02", "D14", "D10"]
    values = distribution.numeric_values(assets, "purchase_price_usd")
    box = distribution.box_stats(values)
    assert (box["q1"], box["median"], box["q3"]) == (525.0, 850.0, 1175.0)
    assert (box["whisker_lo"], box["whisker_hi"], box["outliers"]) == (100.0, 1200.0, 2)


def test_null_serial_enrollment_pairs_only_in_the_merge(spark, frames):
    assets, enrollment, _ = frames
    extra = spark.createDataFrame([(None, "NV-1", "Azure AD Join", False, "Assigned", "Assigned", "MacOS")], STG_ENROLLMENT_SCHEMA)
    more = enrollment.unionByName(extra)
    assert reconcile.reconcile_outer(assets, more).count() == 17
    merged = reconcile.merge_with_presence(assets, more).collect()
    assert len(merged) == 16
    paired = [r for r in merged if r["asset_id"] == "D14"]
    assert len(paired) == 1 and paired[0]["merge_type"] == "Both"


def test_duplicate_enrollment_multiplies_pairs(spark, frames):
    assets, enrollment, employees = frames
    extra = spark.createDataFrame([("S01", "NV-1", "Azure AD Join", False, "Assigned", "Assigned", "MacOS")], STG_ENROLLMENT_SCHEMA)
    more = enrollment.unionByName(extra)
    assert reconcile.reconcile_outer(assets, more).count() == 17
    depts = {r["department"]: (r["asset_count"], r["total_investment_usd"]) for r in profile.department_investment(finding_totals.totals_by_department(assets, more, employees)).collect()}
    assert depts["IT"] == (5, 5200.0)


def test_hot_key_paths_give_the_same_rows(frames):
    assets, enrollment, employees = frames
    forced = {"min_hot_rows": 1, "sample_fraction": 1.0, "rows_per_task": 2}
    plain = sorted(map(tuple, _flagged(assets, enrollment, employees).collect()), key=repr)
    hot = sorted(map(tuple, _flagged(assets, enrollment, employees, **forced).collect()), key=repr)
    assert plain == hot
    a = sorted(map(tuple, reconcile.asset_audit(assets, enrollment).collect()), key=repr)
    b = sorted(map(tuple, reconcile.asset_audit(assets, enrollment, **forced).collect()), key=repr)
    assert a == b


def test_totals_equal_counting_the_merged_rows(spark, frames):
    """Repeated rows, NULL serials on both sides, people listed twice or without id."""
    rng = random.Random(6)
    serials, people = [None, "DEFAULT", *[f"T{i}" for i in range(12)]], [None, "", *[f"NV-{i}" for i in range(6)]]
    statuses = ["In_Use", "Under_Maintenance", "Retired", "Lost", None, "in use"]
    assets = [(f"X{i}", rng.choice(serials), rng.choice(statuses), rng.choice(people), rng.choice([None, 10.25, 99.99])) for i in range(120)]
    assets = spark.createDataFrame(assets, "asset_id string, serial_number string, asset_status string, Assigned_To_ID string, purchase_price_usd double")
    assets = assets.withColumn("device_category", F.lit("Laptop"))
    enrollment = spark.createDataFrame(
        [(rng.choice([*serials, "only here"]), rng.choice([*people, "NV-99"])) for _ in range(90)], "serial_number string, Primary_User string"
    )
    roster = [(p, rng.choice(["IT", "HR", None]), "name", "Working") for p in [None, *people[2:6], "NV-0", "NV-0", "NV-1"]]
    employees = spark.createDataFrame(roster, "Employee_ID string, department string, full_name string, status string")
    flagged = _flagged(assets, enrollment, employees)
    expected = flagged.groupBy("department").agg(
        F.count("*"), F.count("serial_number"), F.round(F.coalesce(F.sum("purchase_price_usd"), F.lit(0.0)), 2),
        *[F.count_if(f) for f in ("is_missing", "is_ghost", "is_mismatch", "is_virtual")],
    )
    for options in ({}, {"min_hot_rows": 1, "sample_fraction": 1.0, "rows_per_task": 2}):
        got = finding_totals.totals_by_department(assets, enrollment, employees, **options)
        assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expected.collect()))


def test_dates_are_strict(spark):
    from assetlens.functions.dates import iso_date_sql

    df = spark.createDataFrame(
        [("",), (" ",), ("2020-02-30",), (" 2020-02-28 ",), ("2020-02-29",), ("15/03/2021",), ("2016-09-05T00:00:00",), (None,)],
        "d string",
    )
    got = [r[0] for r in df.selectExpr(iso_date_sql("d")).collect()]
    assert [str(x) if x else None for x in got] == [None, None, None, "2020-02-28", "2020-02-29", None, None, None]


def test_multi_device_owners_counts_distinct_active_assets(spark, frames):
    assets, _, employees = frames
    extra = [
        ASSETS[0],  # a verbatim copy of D01 counts once
        ("D16", "S16", None, "In_Use", "NV-4", 10.0),
        ("D17", "S17", "Laptop", "In_Use", "NV-9", 1.0),
        ("D18", "S18", "Laptop", "Under_Maintenance", "NV-9", 1.0),
        ("D19", "S19", "Laptop", "Lost", "NV-9", 1.0),
    ]
    more = assets.unionByName(clean.clean_assets(spark.createDataFrame(asset_rows(extra), STG_ASSETS_SCHEMA)))
    got = {
        (r["Assigned_To_ID"], r["device_category"]): (r["active_devices"], r["on_roster"])
        for r in reconcile.multi_device_owners(more, employees).collect()
    }
    assert got == {
        ("NV-1", "Laptop"): (3, True),
        ("NV-3", "Server"): (2, True),
        ("NV-4", None): (2, True),
        ("NV-9", "Laptop"): (2, False),
    }


def test_replacement_forecast_window_edges(spark):
    from assetlens.operators import marts

    # asset_id, category, status, eol_date, replacement_cost
    rows = [
        ("E1", "Laptop", "In_Use", "2027-01-01", 100.0),  # the as-of day is inside
        ("E1", "Laptop", "In_Use", "2027-01-01", 100.0),  # a copy counts once
        ("E2", "Laptop", "Under_Maintenance", "2027-03-31", None),
        ("E3", "Laptop", "In_Use", "2026-12-31", 50.0),  # already past
        ("E4", "Laptop", "In_Use", "2028-12-31", 70.0),  # last day of the eighth quarter
        ("E5", "Laptop", "In_Use", "2029-01-01", 80.0),  # after the window
        ("E6", "Laptop", "Retired", "2027-05-05", 90.0),  # not active
        ("E7", None, "In_Use", "2027-05-05", None),
        ("E8", "Server", "In_Use", "", 10.0),  # no end-of-life date
    ]
    out = []
    for asset_id, cat, status, eol, cost in rows:
        rec = dict.fromkeys(STG_ASSETS_SCHEMA.fieldNames())
        rec.update(asset_id=asset_id, serial_number=asset_id, device_category=cat, asset_status=status,
                   eol_date=eol, replacement_cost=cost)
        out.append(tuple(rec[c] for c in STG_ASSETS_SCHEMA.fieldNames()))
    assets = clean.clean_assets(spark.createDataFrame(out, STG_ASSETS_SCHEMA))
    got = {
        (r["device_category"], str(r["quarter_start"])): (r["assets"], r["replacement_cost"])
        for r in marts.replacement_forecast(assets, "2027-01-01").collect()
    }
    assert got == {
        ("Laptop", "2027-01-01"): (2, 100.0),
        ("Laptop", "2028-10-01"): (1, 70.0),
        (None, "2027-04-01"): (1, 0.0),
    }


def test_custody_runs_join_up_over_days_and_ignore_copies(spark):
    from datetime import datetime, timedelta

    from assetlens.operators.checkins import device_custody_history
    from assetlens.streaming.device_activity import CHECKIN_SCHEMA

    start = datetime(2026, 12, 1, 12)

    def checkin(i, user, hours, delay=0):
        seen = start + timedelta(hours=hours)
        return (i, "S", user, seen, seen + timedelta(days=delay))

    rows = [checkin(1, "A", 0), checkin(1, "A", 0), checkin(2, "A", 30), checkin(3, "", 31), checkin(4, "B", 32),
            checkin(5, "A", 33, delay=31), checkin(6, "B", 60), checkin(7, "A", 61), checkin(8, None, 62)]
    got = device_custody_history(spark.createDataFrame(rows, CHECKIN_SCHEMA)).orderBy("custody_no").collect()
    assert [(r["custody_no"], r["user_id"], r["checkins"]) for r in got] == [(1, "A", 2), (2, "B", 2), (3, "A", 1)]
    assert [r["handed_over_at"] for r in got] == [start + timedelta(hours=32), start + timedelta(hours=61), None]
