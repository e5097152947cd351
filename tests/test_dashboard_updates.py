"""Updated dashboard tables against rebuilt ones, on the test tables."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from assetlens.plans import dashboard_updates
from assetlens.plans.refresh import MART_NAMES
from assetlens.sources.catalog import qualified, replace_table, table_folder
from assetlens.sources.tables import read_extract
from tests.conftest import rows_of, tables_dir

DAY = "2027-01-01"


@pytest.fixture(params=["sf0.001", "odd"])
def staged(spark, request):
    """A session with staged tables and dashboards, and a changed extract."""
    session = spark.newSession()
    name = f"dash_{uuid.uuid4().hex[:8]}"
    session.sql(f"CREATE DATABASE {name}")
    session.catalog.setCurrentDatabase(name)
    for table in ("stg_assets", "dim_employees", "stg_enrollment"):
        replace_table(session, table, read_extract(session, tables_dir(request.param), table))
    dashboard_updates.rebuild_dashboards(session, DAY)
    assets = read_extract(session, tables_dir(request.param), "stg_assets")
    pick = F.abs(F.xxhash64("asset_id")) % 10
    changed = assets.where(pick != 0).withColumns(
        {
            "asset_status": F.when(pick == 1, "Retired").otherwise(F.col("asset_status")),
            "serial_number": F.when(pick == 2, None).when(pick == 3, F.lower("serial_number")).otherwise(F.col("serial_number")),
            "Assigned_To_ID": F.when(pick == 4, "NV-2").otherwise(F.col("Assigned_To_ID")),
            "purchase_price_usd": F.when(pick == 5, 12.34).otherwise(F.col("purchase_price_usd")),
        }
    )
    return session, changed.union(assets.where(pick == 6))


def tables(session) -> dict:
    return {name: rows_of(session.read.parquet(table_folder(session, name))) for name in MART_NAMES}


def test_update_equals_rebuild_also_after_a_stop(staged, monkeypatch):
    session, extract = staged
    replace = dashboard_updates.replace_table

    def stop_at_enrollment(spark, name, *args, **kwargs):
        if name == "mart_enrollment":
            raise RuntimeError("stopped")
        return replace(spark, name, *args, **kwargs)

    monkeypatch.setattr(dashboard_updates, "replace_table", stop_at_enrollment)
    with pytest.raises(RuntimeError, match="stopped"):
        dashboard_updates.load_assets(session, extract, DAY)
    monkeypatch.setattr(dashboard_updates, "replace_table", replace)
    moved = {r["mart_name"]: tuple(r)[1:] for r in dashboard_updates.load_assets(session, extract, DAY).collect()}
    assert moved["mart_audit"] == (0, 0, 0) and moved["mart_overview"] == (0, 0, 1)
    updated = tables(session)
    again = dashboard_updates.load_assets(session, extract, DAY).collect()
    assert all(tuple(r)[1:] == (0, 0, 0) for r in again)
    dashboard_updates.rebuild_dashboards(session, DAY)
    assert tables(session) == updated


def test_changed_employees_rebuild_the_tables(staged):
    session, _ = staged
    employees = session.table(qualified(session, "dim_employees")).limit(40)
    replace_table(session, "dim_employees", employees)
    dashboard_updates.update_dashboards(session, DAY)
    updated = tables(session)
    dashboard_updates.rebuild_dashboards(session, DAY)
    assert tables(session) == updated
