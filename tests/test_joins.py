"""Joins with heavy keys give the rows of the plain join, however the keys are dealt out."""

from __future__ import annotations

from collections import Counter

import pytest

from assetlens.operators.joins import skew_safe_join

LEFT_KEYS = ["hot"] * 30 + ["left hot"] * 20 + ["right hot"] * 2 + ["only left"] * 15 + ["a", "b"] + [None] * 12
RIGHT_KEYS = ["hot"] * 25 + ["left hot"] + ["right hot"] * 20 + ["only right"] * 15 + ["b", "c"] + [None] * 9
DEALT = {"min_hot_rows": 5, "sample_fraction": 1.0, "rows_per_task": 4}


def _sides(spark):
    left = spark.createDataFrame([(k, i) for i, k in enumerate(LEFT_KEYS)], "lk string, li int")
    right = spark.createDataFrame([(k, i) for i, k in enumerate(RIGHT_KEYS)], "rk string, ri int")
    return left, right


def _expected(how, null_equal):
    def equal(a, b):
        return a == b and (a is not None or null_equal)

    pairs = [(a, i, b, j) for i, a in enumerate(LEFT_KEYS) for j, b in enumerate(RIGHT_KEYS) if equal(a, b)]
    seen_left, seen_right = {p[1] for p in pairs}, {p[3] for p in pairs}
    if how != "inner":
        pairs += [(a, i, None, None) for i, a in enumerate(LEFT_KEYS) if i not in seen_left]
    if how == "full":
        pairs += [(None, None, b, j) for j, b in enumerate(RIGHT_KEYS) if j not in seen_right]
    return Counter(pairs)


@pytest.mark.parametrize("options", [{}, DEALT], ids=["plain", "dealt"])
@pytest.mark.parametrize("null_equal", [False, True])
@pytest.mark.parametrize("how", ["full", "left", "inner"])
def test_rows_equal_the_plain_join(spark, how, null_equal, options):
    left, right = _sides(spark)
    joined = skew_safe_join(left, right, "lk", "rk", how, null_equal=null_equal, **options)
    assert Counter((r["lk"], r["li"], r["rk"], r["ri"]) for r in joined.collect()) == _expected(how, null_equal)
    if how != "inner":
        assert all((r["li"] is not None, r["ri"] is not None) == (r["_in_left"], r["_in_right"]) for r in joined.collect())


def test_rows_keep_their_place_when_their_order_changes(spark):
    """A task that runs again may see its rows in another order."""
    from pyspark.sql import functions as F

    from assetlens.operators.joins import _placed

    left, _ = _sides(spark)
    heavy = spark.createDataFrame([("hot", 5, 2)], "_heavy string, _l int, _r int")
    first, again = (
        {(r["li"], r["_l_at"], r["_r_at"]) for r in _placed(df, "lk", heavy, "_l", "_r", False).collect()}
        for df in (left, left.repartition(3).sort(F.desc("li")))
    )
    assert first == again
    assert len({at for i, at, _ in first if i < 30}) == 5


@pytest.mark.parametrize("options", [{}, DEALT], ids=["plain", "dealt"])
@pytest.mark.parametrize("null_equal", [False, True])
def test_large_roster_is_hashed_and_the_left_rows_not_sorted(spark, monkeypatch, null_equal, options):
    from assetlens.operators import joins
    from tests.test_plans import plan_of

    monkeypatch.setattr(joins, "HASHED_ROWS", 1)
    left, right = _sides(spark)
    joined = skew_safe_join(left, right, "lk", "rk", "left", null_equal=null_equal, hash_right=True, **options)
    assert Counter((r["lk"], r["li"], r["rk"], r["ri"]) for r in joined.collect()) == _expected("left", null_equal)
    assert "ShuffledHashJoin" in plan_of(joined) and "SortMergeJoin" not in plan_of(joined)
