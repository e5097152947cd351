"""Tables of periods, live views, pseudonyms and ranks, on small made-up rows."""

from __future__ import annotations

import hashlib
import hmac
import uuid

import pytest
from pyspark.sql import functions as F

from assetlens.operators.pseudonyms import pseudonym
from assetlens.operators.replacement import numbered_in_order
from assetlens.sources import catalog, periods


@pytest.fixture
def session(spark):
    own = spark.newSession()
    database = f"histories_{uuid.uuid4().hex[:8]}"
    own.sql(f"CREATE DATABASE {database}")
    own.catalog.setCurrentDatabase(database)
    return own


def _state(session, *rows):
    return session.createDataFrame(list(rows), "person string, team string")


def _history(session):
    return sorted((p, t or "", str(a), str(b)) for p, t, a, b in periods.periods(session, "teams").select("person", "team", "valid_from", "valid_to").collect())


def test_periods_follow_extracts_and_repeats_change_nothing(session):
    first = _state(session, ("a", "x"), ("a", "x"), ("b", None))
    second = _state(session, ("a", "y"))
    third = _state(session, ("a", "x"), ("b", None))
    for extract, day in ((first, "2026-01-01"), (second, "2026-02-01"), (third, "2026-03-01")):
        periods.record_state(session, "teams", extract, day)
        once = _history(session)
        periods.record_state(session, "teams", extract, day)
        assert _history(session) == once
    assert once == [
        ("a", "x", "2026-01-01", "2026-02-01"),
        ("a", "x", "2026-03-01", "None"),
        ("a", "y", "2026-02-01", "2026-03-01"),
        ("b", "", "2026-01-01", "2026-02-01"),
        ("b", "", "2026-03-01", "None"),
    ]
    periods.record_state(session, "teams", second, "2026-02-01")
    assert _history(session) == once
    with pytest.raises(ValueError, match="too late"):
        periods.record_state(session, "teams", first, "2026-02-01")


def test_periods_after_a_stop_and_a_corrected_extract(session, monkeypatch):
    periods.record_state(session, "teams", _state(session, ("a", "x"), ("b", "x")), "2026-01-01")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(periods, "replace_table", stop)
        with pytest.raises(RuntimeError):
            periods.record_state(session, "teams", _state(session, ("a", "x")), "2026-02-01")
    periods.record_state(session, "teams", _state(session, ("a", "x")), "2026-02-01")
    assert _history(session) == [("a", "x", "2026-01-01", "None"), ("b", "x", "2026-01-01", "2026-02-01")]
    periods.record_state(session, "teams", _state(session, ("a", "x"), ("b", "x")), "2026-02-01")
    assert _history(session) == [("a", "x", "2026-01-01", "None"), ("b", "x", "2026-01-01", "None")]


def test_empty_extract_ends_everything(session):
    periods.record_state(session, "teams", _state(session, ("a", "x")), "2026-01-01")
    periods.record_state(session, "teams", _state(session, ("a", "x")).limit(0), "2026-02-01")
    assert _history(session) == [("a", "x", "2026-01-01", "2026-02-01")]


def test_another_session_follows_a_table(session):
    catalog.replace_table(session, "numbers", session.range(3))
    view = catalog.follow_table(session, "numbers")
    reader = session.newSession()
    assert reader.table(view).count() == 3
    catalog.replace_table(session, "numbers", session.range(5))
    assert reader.table(view).count() == 5
    with pytest.raises(ValueError, match="no table"):
        catalog.follow_table(session, "nothing")


def test_pseudonyms_are_keyed_hashes(spark):
    values = ["NV-1", "nv-1", "", None, "Đặng"]
    frame = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in frame.select(pseudonym("v", "person", "made-up key")).collect()]
    key = hashlib.sha256(b"made-up key").digest()
    assert got == [v if v is None else hmac.new(key, f"person:{v}".encode(), "sha256").hexdigest() for v in values]
    with pytest.raises(ValueError):
        pseudonym("v", "person", "")


def test_ranks_of_a_group_that_spans_many_ranges(spark):
    rows = spark.range(2000).select(F.when(F.col("id") % 50 == 0, "small").otherwise("large").alias("g"), (-F.col("id")).alias("v"))
    got = numbered_in_order(rows, ["g"], ["v"], "place").collect()
    want = {}
    for group in ("small", "large"):
        want[group] = sorted(r["v"] for r in got if r["g"] == group)
    assert len(got) == 2000
    assert all(want[r["g"]][r["place"] - 1] == r["v"] for r in got)
