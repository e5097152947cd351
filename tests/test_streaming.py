"""Streaming jobs over landing folders the tests fill; all rows are made up."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from assetlens.operators import clean, profile, reconcile
from assetlens.schemas import STG_ENROLLMENT_SCHEMA
from assetlens.sources.tables import load_tables
from assetlens.streaming import alerts, audit_counts, enrollment_load
from tests.conftest import tables_dir

HEADER = ",".join(STG_ENROLLMENT_SCHEMA.fieldNames())


def write(folder, name, lines, header=HEADER):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(header + "\n" + "".join(line + "\n" for line in lines))


def test_incremental_load_rejects_bad_files_whole_and_resumes(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    landing, table, rejects, ckpt = (os.path.join(base, p) for p in ("landing", "table", "rejects", "ckpt"))
    good = "SN{i},NV-{i},Azure AD Join,True,Assigned,Assigned,MacOS"
    write(landing, "a.csv", [good.format(i=i) for i in range(3)] + [good.format(i=0)])
    write(landing, "b.csv", [good.format(i=10), "SN11,NV-11,Azure AD Join,Yes,Assigned,Assigned,MacOS"])
    write(landing, "c.csv", [good.format(i=20)], header="serial,user,join,autopilot,profile,asm,os")
    enrollment_load.start_enrollment_load(spark, landing, table, rejects, ckpt, files_per_batch=1)
    loaded = Counter(r["serial_number"] for r in enrollment_load.loaded_enrollment(spark, table).collect())
    assert loaded == {"SN0": 2, "SN1": 1, "SN2": 1}
    assert {os.path.basename(r["file"]) for r in enrollment_load.rejected_files(spark, rejects).collect()} == {"b.csv", "c.csv"}
    write(landing, "d.csv", [good.format(i=30)])
    enrollment_load.start_enrollment_load(spark, landing, table, rejects, ckpt, files_per_batch=1)
    loaded = Counter(r["serial_number"] for r in enrollment_load.loaded_enrollment(spark, table).collect())
    assert loaded == {"SN0": 2, "SN1": 1, "SN2": 1, "SN30": 1}


def test_incremental_load_reads_files_as_the_batch_reader_does(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    landing, table, rejects, ckpt = (os.path.join(base, p) for p in ("landing", "table", "rejects", "ckpt"))
    write(landing, "line break.csv", ['"SN\n1",NV-1,Azure AD Join,True,Assigned,Assigned,"Mac ""OS"""'])
    names = HEADER.split(",")
    write(landing, "reordered[1].csv", ["MacOS,Assigned,Assigned,False,Azure AD Join,NV-2,SN2"], header=",".join(reversed(names)))
    write(landing, "more.csv", ["SN3,NV-3,Azure AD Join,True,Assigned,Assigned,MacOS,x"], header=HEADER + ",note")
    write(landing, "no records.csv", [])
    write(landing, "bad header.csv", [], header="serial,user")
    open(os.path.join(landing, "empty.csv"), "w").close()
    enrollment_load.start_enrollment_load(spark, landing, table, rejects, ckpt)
    loaded = {tuple(r) for r in enrollment_load.loaded_enrollment(spark, table).collect()}
    assert loaded == {
        ("SN\n1", "NV-1", "Azure AD Join", True, "Assigned", "Assigned", 'Mac "OS"'),
        ("SN2", "NV-2", "Azure AD Join", False, "Assigned", "Assigned", "MacOS"),
        ("SN3", "NV-3", "Azure AD Join", True, "Assigned", "Assigned", "MacOS"),
    }
    rejected = {os.path.basename(r["file"]) for r in enrollment_load.rejected_files(spark, rejects).collect()}
    assert rejected == {"bad%20header.csv"}


def _parts(spark, df, n):
    folder = tempfile.mkdtemp(prefix="parts-")
    df.repartition(n).write.mode("overwrite").parquet(folder)
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))


def _arrive(files, landing):
    os.makedirs(landing, exist_ok=True)
    for f in files:
        os.link(f, os.path.join(landing, os.path.basename(f)))


def test_streamed_audit_counts_equal_the_batch_audit(spark):
    t = load_tables(spark, tables_dir("odd"))
    assets = clean.clean_assets(t.stg_assets)
    expected = {r["audit_status"]: r["count"] for r in profile.audit_summary(reconcile.asset_audit(assets, t.stg_enrollment)).collect()}
    files = _parts(spark, t.stg_enrollment, 5)
    base = tempfile.mkdtemp(prefix="audit-stream-")
    landing, state, ckpt = (os.path.join(base, p) for p in ("landing", "state", "ckpt"))
    def stream():
        return alerts.enrollment_stream(spark, landing, 1)

    _arrive(files[:2], landing)
    audit_counts.start_audit_counts(spark, stream, assets, state, ckpt)
    _arrive(files[2:], landing)
    audit_counts.start_audit_counts(spark, stream, assets, state, ckpt)
    got = {r["audit_status"]: r["count"] for r in audit_counts.audit_counts_now(spark, assets, state).collect()}
    assert got == expected
    published = {r["audit_status"]: r["count"] for r in spark.table("streaming_audit_counts").collect()}
    assert published == expected


def test_alerts_are_emitted_once_across_restarts(spark):
    t = load_tables(spark, tables_dir("odd"))
    roster = t.dim_employees
    files = _parts(spark, t.stg_enrollment, 4)
    base = tempfile.mkdtemp(prefix="alerts-")
    landing, out, ckpt = (os.path.join(base, p) for p in ("landing", "out", "ckpt"))

    def build(batch):
        return alerts.unknown_user_alerts(batch, roster)

    _arrive(files[:1], landing)
    alerts.run_alerts(alerts.enrollment_stream(spark, landing, 1), build, out, ckpt)
    alerts.run_alerts(alerts.enrollment_stream(spark, landing, 1), build, out, ckpt)
    _arrive(files[1:], landing)
    alerts.run_alerts(alerts.enrollment_stream(spark, landing, 1), build, out, ckpt)
    emitted = alerts.emitted_alerts(spark, out)
    cols = ["serial_number", "Primary_User", "Entra_Join_Type", "OS"]
    assert emitted.columns == cols
    ids = roster.select(F.col("Employee_ID").alias("Primary_User")).distinct()
    want = t.stg_enrollment.join(ids, "Primary_User", "left_anti").select(*cols)
    assert Counter(emitted.collect()) == Counter(want.collect())


def test_running_totals_survive_replays_and_gaps(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="totals-"), "totals")

    def delta(rows):
        return spark.createDataFrame(rows, "audit_status string, delta bigint")

    def totals(batch_id):
        return {r["audit_status"]: r["count"] for r in audit_counts.current_counts(spark, delta([]), (path, batch_id)).collect()}

    audit_counts.write_running_totals(spark, delta([("Healthy", 3), ("Ghost Device", 1)]), path, 0)
    audit_counts.write_running_totals(spark, delta([("Healthy", 2)]), path, 1)
    audit_counts.write_running_totals(spark, delta([("Healthy", 2)]), path, 1)  # a replayed batch
    assert totals(1) == {"Healthy": 5, "Ghost Device": 1}
    audit_counts.write_running_totals(spark, delta([("Ghost Device", -1)]), path, 3)  # batch 2 absent
    assert totals(3) == {"Healthy": 5}
    assert audit_counts.latest_batch(spark, path) == 3
    assert audit_counts.latest_batch(spark, path, below=3) == 1
    assert audit_counts.latest_batch(spark, path + "-none") is None


def test_small_batch_does_not_shuffle_the_register(spark):
    from tests.test_plans import plan_of

    t = load_tables(spark, tables_dir("sf0.001"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(audit_counts.pair_delta(t.stg_enrollment.limit(50), clean.clean_assets(t.stg_assets)))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    tree = plan.split("\n\n")[0]
    assert "BroadcastHashJoin Inner" in tree and "SortMergeJoin Inner" not in tree


def test_large_batches_do_not_shuffle_the_register_again(spark, monkeypatch):
    from tests.test_plans import plan_of

    monkeypatch.setattr(audit_counts, "small_batch", lambda rows: False)
    t = load_tables(spark, tables_dir("sf0.001"))
    assets = clean.clean_assets(t.stg_assets)
    dealt = audit_counts.dealt_by_serial(assets)
    assert dealt.count() == assets.where("serial_number is not null").count()
    serials = t.stg_enrollment.select("serial_number").where("serial_number is not null").distinct()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for delta, rows in ((audit_counts.pair_delta, t.stg_enrollment), (audit_counts.first_sighting_delta, serials)):
            counted = delta(rows, assets, dealt)
            assert Counter(map(tuple, counted.collect())) == Counter(map(tuple, delta(rows, assets).collect()))
            plan = plan_of(counted).splitlines()
            assert not [line for line in plan if "hashpartitioning(a_serial" in line and "ENSURE_REQUIREMENTS" in line]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        dealt.unpersist()
