"""Sources and sinks: CSV round trips, catalog staging, views, JDBC ranges.

All rows are made up for the tests.
"""

from __future__ import annotations

import os
import random
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from assetlens.plans import refresh
from assetlens.schemas import STG_ENROLLMENT_SCHEMA
from assetlens.sources import catalog, changes, csv as csvsrc, inference

AWKWARD = [
    ("SN, with comma", 'says "hi"', "Azure AD Join", True, "Assigned", "Assigned", "Windows 11"),
    ("SN-line\nbreak", "  spaced  ", "Hybrid Azure AD Join", False, "Not Assigned", "Not Registered", "MacOS"),
    ("SN-NA", "NA", "Azure AD Register", None, "Not Registered", "Assigned", ""),
    ("sn-lower ", "", "Azure AD Join", True, "Assigned", "Assigned", None),
    ("SN-ü", "Nguyễn", "Azure AD Join", False, "Assigned", "Assigned", "Windows 10"),
    ("SN-ü", "Nguyễn", "Azure AD Join", False, "Assigned", "Assigned", "Windows 10"),
]


def expected_after_csv(rows):
    out = []
    for r in rows:
        out.append(tuple(None if (isinstance(v, str) and (v == "" or v in csvsrc.NA_TOKENS)) else v for v in r))
    return sorted(out, key=repr)


def test_csv_round_trip_keeps_values(spark):
    df = spark.createDataFrame(AWKWARD, STG_ENROLLMENT_SCHEMA)
    target = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    csvsrc.csv_sink(df, target)
    csvsrc.csv_sink(df.limit(2), target)
    assert spark.read.text(target).count() > 0
    back = csvsrc.csv_scan(spark, target, STG_ENROLLMENT_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=repr) == expected_after_csv(AWKWARD[:2])
    csvsrc.csv_sink(df, target)
    back = csvsrc.csv_scan(spark, target, STG_ENROLLMENT_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=repr) == expected_after_csv(AWKWARD)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_quoted_line_breaks_are_read_by_many_tasks(spark, line_end):
    """Pieces of a few hundred bytes, some wholly inside one long field."""
    rng = random.Random(2)
    pick = lambda: rng.choice(["plain", "a,b", 'say ""x""', "two\nlines", "\n", '""', " pad ", "long\nnote\n" * rng.choice([1, 1, 200])])
    folder = tempfile.mkdtemp(prefix="csv-")
    expected = Counter()
    for name in ("one.csv", "two.csv"):
        rows = [[str(i), f"{pick()}{i}", pick()] for i in range(300)]
        expected.update((a, b.replace('""', '"'), c.replace('""', '"')) for a, b, c in rows)
        with open(os.path.join(folder, name), "w", newline="") as out:
            out.write(line_end.join([f'id,"first\nname",other', *[f'{a},"{b}","{c}"' for a, b, c in rows], ""]))
    settings = {"spark.sql.files.maxPartitionBytes": "900", "spark.sql.files.openCostInBytes": "1"}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        found = csvsrc.csv_text_scan(spark, folder)
        assert found.columns == ["id", "first\nname", "other"]
        assert Counter(map(tuple, found.collect())) == expected
        assert found.rdd.getNumPartitions() > 20
    finally:
        for key in settings:
            spark.conf.unset(key)


def test_csv_binds_columns_by_header_name(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "e.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("OS,serial_number,Primary_User,Entra_Join_Type,Windows_Device_Autopilot,Windows_Autopilot_Profile,ASM_State\n")
        fh.write("MacOS,SN1,NV-1,Azure AD Join,True,Assigned,Assigned\n")
    row = csvsrc.csv_scan(spark, path, STG_ENROLLMENT_SCHEMA).first()
    assert (row["serial_number"], row["OS"], row["Windows_Device_Autopilot"]) == ("SN1", "MacOS", True)


def test_first_match_prefers_pattern_order_then_byte_order(spark):
    folder = tempfile.mkdtemp(prefix="match-")
    header = ",".join(STG_ENROLLMENT_SCHEMA.fieldNames()) + "\n"
    for name, serial in (("master_b.csv", "B"), ("master_a.csv", "A"), ("other.csv", "O")):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(header + f"{serial},NV-1,Azure AD Join,False,Assigned,Assigned,MacOS\n")
    got = csvsrc.csv_first_match(spark, folder, ["missing.csv", "master_*.csv"], STG_ENROLLMENT_SCHEMA)
    assert got.first()["serial_number"] == "A"
    with pytest.raises(FileNotFoundError, match="missing"):
        csvsrc.csv_first_match(spark, folder, ["missing.csv"], STG_ENROLLMENT_SCHEMA)


def test_staging_refresh_validates_before_touching(spark):
    good = spark.createDataFrame(AWKWARD, STG_ENROLLMENT_SCHEMA)
    catalog.staging_refresh(spark, [("stg_enroll_test", good, STG_ENROLLMENT_SCHEMA)])
    catalog.staging_refresh(spark, [("stg_enroll_test", good, STG_ENROLLMENT_SCHEMA)])
    assert spark.table(catalog.qualified(spark, "stg_enroll_test")).count() == len(AWKWARD)
    spark.sql(f"CREATE OR REPLACE TEMP VIEW enroll_view AS SELECT * FROM {catalog.qualified(spark, 'stg_enroll_test')}")
    bad = good.drop("OS")
    with pytest.raises(ValueError, match="stg_enroll_test"):
        catalog.staging_refresh(spark, [("stg_enroll_test", bad, STG_ENROLLMENT_SCHEMA)])
    assert spark.table("enroll_view").count() == len(AWKWARD)
    catalog.staging_refresh(spark, [("stg_enroll_test", good.limit(2), STG_ENROLLMENT_SCHEMA)])
    assert spark.table("enroll_view").count() == 2


def test_views_follow_staging_but_snapshot_does_not(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    extracts = refresh.raw_extracts(spark, folder)
    catalog.staging_refresh(spark, extracts)
    published = {r["view_name"]: r["rows"] for r in refresh.publish_views(spark).collect()}
    snapshot_rows = spark.table(catalog.qualified(spark, "fct_assets_audit")).count()
    assert snapshot_rows == published["fct_assets_audit"]
    name, df, schema = extracts[2]
    catalog.staging_refresh(spark, [(name, df.limit(10), schema)])
    assert spark.table("fct_assets_audit").count() != published["fct_assets_audit"]
    assert spark.table(catalog.qualified(spark, "fct_assets_audit")).count() == snapshot_rows
    catalog.staging_refresh(spark, extracts)


def test_dates_with_spaces_are_trimmed_before_parsing(spark):
    from assetlens.operators.clean import date_validation_report
    from assetlens.schemas import DIM_EMPLOYEES_SCHEMA, STG_ASSETS_SCHEMA

    cols = STG_ASSETS_SCHEMA.fieldNames()
    row = dict.fromkeys(cols)
    row.update(asset_id="A1", purchase_date=" 2020-01-02", warranty_end_date="2021-02-30", eol_date="", eos_date="unknown")
    assets = spark.createDataFrame([tuple(row[c] for c in cols)], STG_ASSETS_SCHEMA)
    employees = spark.createDataFrame([("NV-1", "n", "IT", "Staff", "15/03/2021", "Working")], DIM_EMPLOYEES_SCHEMA)
    bad = {(r["column_name"], r["value"]) for r in date_validation_report(assets, employees).collect()}
    assert bad == {("warranty_end_date", "2021-02-30"), ("eos_date", "unknown"), ("Join_Date", "15/03/2021")}
    assert assets.select(F.col("purchase_date")).first()[0] == " 2020-01-02"


DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_change_history_records_each_change_once(spark):
    old = [("a", "x", 1.0), ("b", None, float("nan")), ("b", None, float("nan")), ("c", "z", None)]
    new = [("b", None, float("nan")), ("c", "Z", 2.0), ("d", "new", None)]
    schema = "id string, name string, price double"
    table, history = "changing_items", "item_changes"
    extract = spark.createDataFrame(new, schema)
    want = [("a", "removed", None, None, None), ("c", "changed", "name", "z", "Z"), ("c", "changed", "price", None, "2.0"), ("d", "added", None, None, None)]
    catalog.replace_table(spark, table, spark.createDataFrame(old, schema))
    for state in (old, new, old):  # a first run, one after it finished, one that had stopped before the table was replaced
        catalog.replace_table(spark, table, spark.createDataFrame(state, schema))
        found = changes.load_with_history(spark, table, extract, "id", history, "monday")
        assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
    assert changes.load_with_history(spark, table, extract, "id", history, "tuesday").count() == 0
    assert spark.table(catalog.qualified(spark, history)).count() == len(want)


def test_inferred_types_follow_every_field(spark):
    folder = tempfile.mkdtemp(prefix="infer-")
    path = os.path.join(folder, "t.csv")
    with open(path, "w") as fh:
        fh.write("whole,gaps,real,flag,late,none,big,day\n")
        fh.write("1,1,1.5,True,1,,1,2020-01-01\n-2,NA,2e3,False,2,NULL,99999999999999999999,2020-01-02\n3,3,4,,x,,3,\n")
    report = inference.load_with_inferred_types(spark, {"inferred_items": path}).orderBy("position").collect()
    assert [r["inferred_type"] for r in report] == ["bigint", "double", "double", "boolean", "string", "double", "double", "string"]
    assert [(r["value_count"], r["missing_count"]) for r in report][:2] == [(3, 0), (2, 1)]
    stored = spark.table(catalog.qualified(spark, "inferred_items"))
    assert stored.count() == 3 and dict(stored.dtypes)["whole"] == "bigint"
