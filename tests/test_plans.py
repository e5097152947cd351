"""Physical plans: no row-at-a-time Python, pruned scans, one scan per profiled table."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from assetlens.plans import jobs
from tests.conftest import tables_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "name",
    ["audit_summary", "issue_summary", "owner_findings_by_department", "null_profile", "duplicate_key_report",
     "price_density_curve", "sample_exact", "mart_enrollment", "date_validation_report"],
)
def test_no_python_in_plans(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, tables_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_null_profile_scans_each_table_once(spark):
    plan = plan_of(jobs.null_profile(spark, tables_dir("sf0.001")))
    scans = re.findall(r"Scan parquet\s*\S*\s*\(\d+\)\n", plan)
    assert len(scans) == 3


def test_flagship_reads_only_the_columns_it_needs(spark):
    plan = plan_of(jobs.audit_summary(spark, tables_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    widest = max(len(s.split(",")) for s in schemas)
    assert widest <= 4
    assert len(schemas) == 2


def test_findings_read_the_assets_once_for_the_rows_and_once_for_the_total(spark):
    plan = plan_of(jobs.issue_summary(spark, tables_dir("sf0.001")))
    scans = re.findall(r"^\(\d+\) Scan parquet.*\n(?:.+\n)*?Location:.*stg_assets", plan, re.M)
    assert 1 <= len(scans) <= 2
