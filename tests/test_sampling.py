"""Properties of the seeded sampling, fault-injection and approximate operators.

Rows are built by the tests (made-up ids), plus the odd copy of the tables.
"""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from assetlens.operators import clean, distribution, reconcile, sampling
from assetlens.plans import analysis
from assetlens.schemas import (
    DEFAULT_DEPRECIATION_RATE,
    DEPRECIATION_BANDS,
    STG_ASSETS_SCHEMA,
)
from assetlens.sources.tables import load_tables
from tests.conftest import tables_dir

SEED = 11
# Made-up shares of device profiles.
PROFILES = [
    (0.5, ("Azure AD Join", True, "Assigned", "Assigned", "Windows 11")),
    (0.375, ("Azure AD Join", False, "Assigned", "Assigned", "MacOS")),
    (0.125, ("Azure AD Register", None, "Not Assigned", "Assigned", "MacOS")),
]


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


def with_repeats(spark, n):
    """n rows; every fifth row repeats the one before it verbatim."""
    rows = []
    for i in range(n):
        rows.append((f"K{i - 1 if i % 5 == 4 else i}", i % 3))
    return spark.createDataFrame(rows, "k string, v int")


@pytest.mark.parametrize("n,frac,want", [(50, 0.97, 48), (10, 0.05, 0), (30, 0.05, 2), (1000, 0.37, 370)])
def test_sample_exact_sizes(spark, n, frac, want):
    df = with_repeats(spark, n)
    got = sampling.sample_exact(df, frac, SEED)
    assert got.count() == want
    assert not multiset(got) - multiset(df)


def test_sample_repeatable_across_partitioning(spark):
    df = with_repeats(spark, 400)
    a = multiset(sampling.sample_exact(df, 0.3, SEED))
    b = multiset(sampling.sample_exact(df.repartition(7), 0.3, SEED))
    c = multiset(sampling.sample_exact(df, 0.3, SEED + 1))
    assert a == b
    assert a != c


def test_exact_sample_of_many_rows(spark):
    df = spark.range(150_000).withColumnRenamed("id", "k")
    assert sampling.sample_exact(df, 0.4321, SEED, key_cols=["k"]).count() == round(0.4321 * 150_000)


def test_copy_index_spreads_large_groups(spark):
    df = spark.createDataFrame([("same", 1)] * 25 + [("other", 2)] * 3, "k string, v int")
    copies = sampling.with_copy_index(df, chunk_rows=4).collect()
    same = sorted(r["_copy"] for r in copies if r["k"] == "same")
    assert same == list(range(25))
    assert sorted(r["_copy"] for r in copies if r["k"] == "other") == [0, 1, 2]


def test_split_disjoint_sizes(spark):
    df = with_repeats(spark, 100)
    split = sampling.split_disjoint(df, 0.12, SEED)
    assert Counter(r["group"] for r in split.collect()) == {"swap": 10, "unknown": 2}


def test_stratified_sample_is_exact_per_stratum(spark):
    d = tables_dir("odd")
    t = load_tables(spark, d)
    audit = reconcile.asset_audit(clean.clean_assets(t.stg_assets), t.stg_enrollment)
    per_status = {r["audit_status"]: r["count"] for r in audit.groupBy("audit_status").count().collect()}
    sample = sampling.audit_findings_sample(audit, 0.05, SEED)
    got = Counter(r["audit_status"] for r in sample.collect())
    for status, c in per_status.items():
        assert got.get(status, 0) == round(0.05 * c)


def test_assign_key_uniform_and_masked(spark):
    rows = [(f"A{i}", "In_Use" if i % 3 else "Retired") for i in range(6000)]
    df = spark.createDataFrame(rows, "asset_id string, asset_status string")
    domain = spark.createDataFrame([("NV-1",), ("NV-2",), ("NV-3",), ("NV-3",)], "Employee_ID string")
    out = sampling.assign_key(df, F.col("asset_status") == "In_Use", domain, "Employee_ID", "owner", SEED).collect()
    assert all((r["owner"] is None) == (r["asset_status"] != "In_Use") for r in out)
    counts = Counter(r["owner"] for r in out if r["owner"])
    assert set(counts) == {"NV-1", "NV-2", "NV-3"}
    assert all(abs(c - 4000 / 3) < 200 for c in counts.values())
    again = sampling.assign_key(df.repartition(5), F.col("asset_status") == "In_Use", domain, "Employee_ID", "owner", SEED)
    assert Counter(tuple(r) for r in again.collect()) == Counter(tuple(r) for r in out)


def test_fill_columns_fit_their_distributions(spark):
    df = spark.range(30_000).select(F.concat(F.lit("NV-"), F.col("id").cast("string")).alias("Employee_ID"))
    depts = ["IT", "HR", "Finance", "Sales", "Academic", "Operations"]
    out = sampling.fill_columns(
        df,
        [("department", "choice", depts, None), ("status", "choice", ["Working", "Disabled"], [0.9, 0.1]),
         ("join_date", "date", "2020-01-01", "2025-01-01")],
        SEED,
    )
    stats = out.agg(
        F.count_if(F.col("status") == "Working").alias("w"), F.min("join_date").alias("lo"),
        F.max("join_date").alias("hi"), F.countDistinct("join_date").alias("days"),
    ).first()
    assert abs(stats["w"] / 30_000 - 0.9) < 0.01
    assert str(stats["lo"]) == "2020-01-01" and str(stats["hi"]) == "2025-01-01" and stats["days"] == 1828
    counts = {r["department"]: r["count"] for r in out.groupBy("department").count().collect()}
    assert set(counts) == set(depts) and all(abs(c - 5000) < 400 for c in counts.values())


def test_corrupt_key_plants_other_and_unknown_ids(spark):
    rows = [(f"S{i}", f"NV-{i % 4}", "swap" if i % 3 else "unknown") for i in range(300)] + [("S-null", None, "swap")]
    df = spark.createDataFrame(rows, "serial_number string, Primary_User string, group string")
    domain = spark.createDataFrame([(f"NV-{i}",) for i in range(4)], "Employee_ID string")
    out = sampling.corrupt_key(df, "group", "Primary_User", domain, "Employee_ID", SEED).collect()
    assert len(out) == 301
    for r in out:
        if r["group"] == "unknown":
            assert r["Primary_User"] == "NV-UNKNOWN"
        else:
            assert r["Primary_User"] in {f"NV-{i}" for i in range(4)}
            assert r["Primary_User"] != r["original_user"]


@pytest.mark.parametrize("n,topups", [(1000, 0), (100, 1)])
def test_allocate_quota_counts(spark, n, topups):
    profiles = PROFILES
    cols = ["Entra_Join_Type", "Windows_Device_Autopilot", "Windows_Autopilot_Profile", "ASM_State", "OS"]
    df = spark.range(n).select(F.col("id").cast("string").alias("serial_number"))
    out = sampling.allocate_quota(df, profiles, cols, SEED).collect()
    assert len(out) == n
    got = Counter(tuple(r[c] for c in cols) for r in out)
    floors = {values: int(n * w) for w, values in profiles}
    assert n - sum(floors.values()) == topups
    for values, floor in floors.items():
        assert floor <= got.get(values, 0) <= floor + topups


def test_inject_faults_plants_exact_counts(spark):
    rows = [(f"A{i}", f"SN{i}", "Laptop", "In_Use", f"NV-{i % 50}") for i in range(1000)]
    rows += [(f"B{i}", f"SB{i}", "Desktop", "In_Storage", None) for i in range(200)]
    rows += [(f"C{i}", f"SC{i}", "Server", "In_Use", "NV-1") for i in range(30)]
    base = spark.createDataFrame(rows, "asset_id string, serial_number string, device_category string, asset_status string, Assigned_To_ID string")
    full = base.select(*[F.col(c) if c in base.columns else F.lit(None).cast(t).alias(c) for c, t in
                         ((f.name, f.dataType) for f in STG_ASSETS_SCHEMA.fields)])
    domain = spark.createDataFrame([(f"NV-{i}",) for i in range(50)], "Employee_ID string")
    feed, planted = sampling.inject_faults(clean.clean_assets(full), domain, "Employee_ID", SEED, PROFILES)
    assert feed.count() == 980
    assert Counter(r["fault"] for r in planted.collect()) == {"missing": 30, "ghost": 10, "swapped_user": 98, "unknown_user": 20}
    users = Counter(r["Primary_User"] for r in feed.collect())
    assert users["NV-UNKNOWN"] == 20


def test_closed_loop_planted_match_the_rates(spark):
    t = load_tables(spark, tables_dir("odd"))
    assets = clean.clean_assets(t.stg_assets)
    employees = clean.clean_employees(t.dim_employees)
    result = {r["fault"]: (r["planted"], r["found"]) for r in analysis.closed_loop_check(spark, assets, employees, SEED, PROFILES).collect()}
    pools = {r["pool"]: r["count"] for r in sampling.enrollment_pools(assets).groupBy("pool").count().collect()}
    m = pools["active"] - (pools["active"] - round(0.97 * pools["active"])) + round(0.05 * pools["not_active"])
    expected = analysis.planted_counts(assets, m)
    assert {k: v[0] for k, v in result.items()} == expected
    assert result["missing"][1] >= result["missing"][0]


def test_seed_depreciation_stays_in_band(spark):
    t = load_tables(spark, tables_dir("odd"))
    seeded = clean.seed_depreciation(t.stg_assets, SEED).select("asset_id", "device_category", "depreciation_rate").collect()
    for r in seeded:
        band = DEPRECIATION_BANDS.get(r["device_category"])
        if band is None:
            assert r["depreciation_rate"] == DEFAULT_DEPRECIATION_RATE
        else:
            assert band[0] <= r["depreciation_rate"] < band[0] + band[1]
    again = clean.seed_depreciation(t.stg_assets.repartition(3), SEED).select("asset_id", "device_category", "depreciation_rate")
    assert Counter(tuple(r) for r in again.collect()) == Counter(tuple(r) for r in seeded)


def _prices(spark):
    t = load_tables(spark, tables_dir("odd"))
    return distribution.numeric_values(clean.clean_assets(t.stg_assets), "purchase_price_usd")


def test_approx_quartiles_within_rank_error(spark):
    values = _prices(spark)
    sorted_vals = sorted(r[0] for r in values.collect())
    n = len(sorted_vals)
    for r in distribution.approx_quartiles(values).collect():
        target = r["p"] * n
        ranks = [i + 1 for i, v in enumerate(sorted_vals) if v == r["value"]]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_binned_density_within_one_percent(spark):
    values = _prices(spark)
    exact = {r["point"]: r["density"] for r in distribution.density_curve(values).collect()}
    approx = {r["point"]: r["density"] for r in distribution.binned_density(values).collect()}
    peak = max(exact.values())
    assert set(exact) == set(approx) and len(exact) == 200
    assert all(abs(approx[p] - exact[p]) <= 0.01 * peak for p in exact)


def test_exact_quartiles_need_refinement(spark):
    df = spark.range(120_000).select((F.col("id") % 9973 * 1.5).alias("v"))
    vals = sorted(r[0] for r in df.collect())
    q = distribution.exact_quantiles(df, [0.25, 0.5, 0.75])
    for p, got in q.items():
        pos = (len(vals) - 1) * p
        lo = math.floor(pos)
        want = vals[lo] + (vals[min(lo + 1, len(vals) - 1)] - vals[lo]) * (pos - lo)
        assert got == pytest.approx(want)


def test_equal_profiles_each_get_their_slot(spark):
    """49 rows over 49 profiles: floating-point quotas would give none."""
    from fractions import Fraction

    rows = spark.range(49).select(F.col("id").cast("string").alias("serial_number"))
    profiles = [(Fraction(1, 49), (str(i),)) for i in range(49)]
    got = sampling.allocate_quota(rows, profiles, ["OS"], SEED).groupBy("OS").count().collect()
    assert len(got) == 49 and all(r["count"] == 1 for r in got)


@pytest.mark.parametrize("n, k", [(100, 7), (5, 9), (300, 150)])
def test_spread_evenly_gives_each_tuple_its_share(spark, n, k):
    """NULLs are values like others, and every row keeps its other columns."""
    rows = spark.createDataFrame([(i, None if i % k == 0 else str(i % k), i % k % 2 == 0) for i in range(n)], "id int, a string, b boolean")
    out = sampling.spread_evenly(rows, ["a", "b"], SEED).collect()
    assert sorted(r["id"] for r in out) == list(range(n))
    tuples = min(n, k)
    counts = Counter((r["a"], r["b"]) for r in out)
    if n >= k:
        assert len(counts) == k and all(n // tuples <= c <= n // tuples + n % tuples for c in counts.values())


@pytest.mark.parametrize("limit", [40, 400])
def test_quartiles_from_a_sketch_equal_sorting(spark, monkeypatch, limit):
    """Few values may be fetched, so the sketch and, for the smaller limit, the histograms decide."""
    monkeypatch.setattr(distribution, "FETCH_LIMIT", limit)
    values = spark.range(60_000).select(F.round(F.exp(F.randn(3) * 2), 2).alias("v"))
    rows = [r.v for r in values.collect()]
    stored = spark.createDataFrame([(v,) for v in rows], "v double")
    rows.sort()
    found = distribution.exact_quantiles(stored, [0.25, 0.5, 0.75])
    for p, got in found.items():
        place = (len(rows) - 1) * p
        low, high = rows[math.floor(place)], rows[math.floor(place) + 1]
        assert got == pytest.approx(low + (high - low) * (place % 1), rel=1e-12)
