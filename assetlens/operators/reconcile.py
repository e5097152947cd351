"""Reconciliation of the asset register against the MDM enrollment export.

Two audits live here and are deliberately kept apart:

- the audit fact (:func:`asset_audit`) follows SQL semantics: a full outer join
  on serial where NULL never matches, and exactly one label per row, first
  matching rule wins;
- the notebook-style findings (:func:`merge_with_presence` onwards) follow
  dataframe semantics: NULL serials pair with NULL serials, inequality is
  two-valued, and one row may carry several findings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetlens.functions import differs_or_null
from assetlens.operators.joins import skew_safe_join
from assetlens.schemas import (
    ACTIVE_STATUSES,
    INACTIVE_STATUSES,
    LABEL_GHOST,
    LABEL_HEALTHY,
    LABEL_HEALTHY_STORAGE,
    LABEL_MISMATCH,
    LABEL_MISSING,
    LABEL_OUT_OF_SCOPE,
    LABEL_UNKNOWN_ASSET,
    MANAGED_CATEGORIES,
    MERGE_ASSET_ONLY,
    MERGE_BOTH,
    MERGE_ENROLLMENT_ONLY,
    RETIRED_STATUS,
)

AUDIT_COLUMNS = ["serial_number", "asset_status", "device_category", "asset_owner", "enrolled_user", "audit_status"]


def _serial_pairs(assets_clean: DataFrame, enrollment: DataFrame, asset_cols, enrollment_cols, null_equal: bool, **join_opts) -> DataFrame:
    a = assets_clean.select(F.col("serial_number").alias("asset_serial_number"), *asset_cols)
    e = enrollment.select(F.col("serial_number").alias("enrollment_serial_number"), *enrollment_cols)
    return skew_safe_join(
        a, e, "asset_serial_number", "enrollment_serial_number", "full", null_equal=null_equal, **join_opts
    )


def reconcile_outer(assets_clean: DataFrame, enrollment: DataFrame, **join_opts) -> DataFrame:
    """Every asset row paired with every enrollment row of exactly the same serial.

    Unmatched rows of either side appear once; NULL serials never match. The
    result carries the shared serial (the asset's, else the enrollment's), each
    side's own serial and the columns the audit reads.
    """
    pairs = _serial_pairs(
        assets_clean,
        enrollment,
        ["asset_id", "device_category", "asset_status", "Assigned_To_ID"],
        ["Primary_User", "Entra_Join_Type", "OS"],
        null_equal=False,
        **join_opts,
    )
    return pairs.select(
        F.coalesce("asset_serial_number", "enrollment_serial_number").alias("serial_number"),
        "asset_serial_number",
        "enrollment_serial_number",
        "asset_id",
        "device_category",
        "asset_status",
        "Assigned_To_ID",
        "Primary_User",
        "Entra_Join_Type",
        "OS",
    )


def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def audit_label_sql(asset_serial: str, status: str, category: str, owner: str, user: str, enrolled: str) -> str:
    """The audit status of one pairing as Spark SQL text, first matching rule wins.

    Arguments are SQL expressions for the asset-side serial, status, category
    and owner, the enrollment's user and a boolean "has an enrollment record".
    A condition that evaluates to NULL is not true, as in any SQL CASE.
    """
    active = f"{status} IN ({_sql_list(ACTIVE_STATUSES)})"
    return f"""CASE
        WHEN {asset_serial} IS NULL THEN '{LABEL_UNKNOWN_ASSET}'
        WHEN {status} IN ({_sql_list(INACTIVE_STATUSES)}) AND {enrolled} THEN '{LABEL_GHOST}'
        WHEN {category} NOT IN ({_sql_list(MANAGED_CATEGORIES)}) OR {status} = '{RETIRED_STATUS}'
            THEN '{LABEL_OUT_OF_SCOPE}'
        WHEN NOT {enrolled} THEN CASE WHEN {active} THEN '{LABEL_MISSING}' ELSE '{LABEL_HEALTHY_STORAGE}' END
        WHEN {owner} IS NULL AND {user} IS NULL THEN
            CASE WHEN {active} THEN '{LABEL_HEALTHY}' ELSE '{LABEL_HEALTHY_STORAGE}' END
        WHEN NOT ({owner} <=> {user}) THEN '{LABEL_MISMATCH}'
        ELSE '{LABEL_HEALTHY}'
    END"""


def audit_view_sql(assets_view: str = "trf_assets", enrollment_table: str = "stg_enrollment") -> str:
    """The audit fact as SQL text over a cleaned asset view and the enrollment table.

    Rows without a serial match nothing; a number drawn from their other values spreads them over the tasks.
    """
    label = audit_label_sql(
        "a.serial_number", "a.asset_status", "a.device_category", "a.Assigned_To_ID", "e.Primary_User",
        "coalesce(e._present, FALSE)",
    )
    return f"""SELECT coalesce(a.serial_number, e.serial_number) AS serial_number,
        a.asset_status, a.device_category, a.Assigned_To_ID AS asset_owner, e.Primary_User AS enrolled_user,
        {label} AS audit_status
    FROM (SELECT *, IF(serial_number IS NULL, xxhash64(asset_id, Assigned_To_ID), 0) AS _spread FROM {assets_view}) a
    FULL OUTER JOIN (SELECT *, TRUE AS _present, IF(serial_number IS NULL, xxhash64(Primary_User, OS), 0) AS _spread FROM {enrollment_table}) e
        ON a.serial_number = e.serial_number AND a._spread = e._spread"""


def audited_pairs(assets_clean: DataFrame, enrollment: DataFrame, enrollment_columns=(), **join_opts) -> DataFrame:
    """The audit fact plus chosen enrollment columns and an ``enrolled`` flag
    (true when the row has an enrollment record)."""
    pairs = _serial_pairs(
        assets_clean,
        enrollment,
        ["device_category", "asset_status", "Assigned_To_ID"],
        ["Primary_User", *enrollment_columns],
        null_equal=False,
        **join_opts,
    )
    label = F.expr(
        audit_label_sql("asset_serial_number", "asset_status", "device_category", "Assigned_To_ID", "Primary_User", "_in_right")
    )
    return pairs.select(
        F.coalesce("asset_serial_number", "enrollment_serial_number").alias("serial_number"),
        "asset_status",
        "device_category",
        F.col("Assigned_To_ID").alias("asset_owner"),
        F.col("Primary_User").alias("enrolled_user"),
        label.alias("audit_status"),
        *enrollment_columns,
        F.col("_in_right").alias("enrolled"),
    )


def asset_audit(assets_clean: DataFrame, enrollment: DataFrame, **join_opts) -> DataFrame:
    """The audit fact: one labelled row per pairing or unmatched row.

    Columns: serial_number (the asset's, else the enrollment's), asset_status,
    device_category, asset_owner, enrolled_user, audit_status.
    """
    return audited_pairs(assets_clean, enrollment, **join_opts).select(*AUDIT_COLUMNS)


MERGE_COLUMNS = [
    "serial_number",
    "asset_id",
    "device_category",
    "asset_status",
    "purchase_price_usd",
    "Assigned_To_ID",
    "Primary_User",
    "merge_type",
]


def merge_with_presence(assets_clean: DataFrame, enrollment: DataFrame, **join_opts) -> DataFrame:
    """Notebook-style outer merge on serial, NULL pairing with NULL.

    ``merge_type`` tags each row 'Both', 'Asset Only' or 'Enrollment Only'.
    k NULL-serial asset rows and m NULL-serial enrollment rows give k*m rows.
    """
    pairs = _serial_pairs(
        assets_clean,
        enrollment,
        ["asset_id", "device_category", "asset_status", "purchase_price_usd", "Assigned_To_ID"],
        ["Primary_User"],
        null_equal=True,
        **join_opts,
    )
    merge_type = (
        F.when(F.col("_in_left") & F.col("_in_right"), F.lit(MERGE_BOTH))
        .when(F.col("_in_left"), F.lit(MERGE_ASSET_ONLY))
        .otherwise(F.lit(MERGE_ENROLLMENT_ONLY))
    )
    return pairs.select(
        F.coalesce("asset_serial_number", "enrollment_serial_number").alias("serial_number"),
        "asset_id",
        "device_category",
        "asset_status",
        "purchase_price_usd",
        "Assigned_To_ID",
        "Primary_User",
        merge_type.alias("merge_type"),
    )


ATTACHED_COLUMNS = MERGE_COLUMNS + ["department", "full_name", "employee_status"]


def attach_owner(merged: DataFrame, employees_clean: DataFrame, owner_source: DataFrame | None = None, **join_opts) -> DataFrame:
    """Left-join the owner's department, name and status onto merged rows.

    Equality is exact and NULL-safe (``Assigned_To_ID`` against the untrimmed
    ``Employee_ID``); repeated employee ids multiply rows. Unowned rows, often a
    large share, skip the shuffle, and a hot owner is spread over several tasks.
    ``owner_source`` (the asset table) lets hot owners be found without
    recomputing the merge.
    """
    emp = employees_clean.select(
        F.col("Employee_ID").alias("_owner_id"),
        "department",
        "full_name",
        F.col("status").alias("employee_status"),
    )
    joined = skew_safe_join(
        merged, emp, "Assigned_To_ID", "_owner_id", "left", null_equal=True, left_profile=owner_source, hash_right=True, **join_opts
    )
    return joined.select(*ATTACHED_COLUMNS)


def flag_findings(
    attached: DataFrame, employees_clean: DataFrame | None = None, user_source: DataFrame | None = None, **join_opts
) -> DataFrame:
    """Attached rows with the four notebook findings as boolean columns.

    - ``is_missing``: asset only, status exactly In_Use or Under_Maintenance (any category);
    - ``is_ghost``: both sides, status exactly In_Storage, Retired or Lost;
    - ``is_mismatch``: both sides, owner and enrolled user differ or either is NULL;
    - ``is_virtual``: both sides, enrolled user NULL or on no roster row
      (only when ``employees_clean`` is given; status is ignored).

    ``user_source`` (the enrollment table) lets hot users be found without
    recomputing the merged rows.
    """
    both = F.col("merge_type") == F.lit(MERGE_BOTH)
    flagged = attached.select(
        *attached.columns,
        F.coalesce(
            (F.col("merge_type") == F.lit(MERGE_ASSET_ONLY)) & F.col("asset_status").isin(*ACTIVE_STATUSES), F.lit(False)
        ).alias("is_missing"),
        F.coalesce(both & F.col("asset_status").isin(*INACTIVE_STATUSES), F.lit(False)).alias("is_ghost"),
        (both & differs_or_null("Assigned_To_ID", "Primary_User")).alias("is_mismatch"),
    )
    if employees_clean is None:
        return flagged
    roster = employees_clean.select(F.col("Employee_ID").alias("_roster_id")).distinct()
    with_roster = skew_safe_join(
        flagged, roster, "Primary_User", "_roster_id", "left", null_equal=False, left_profile=user_source, hash_right=True, **join_opts
    )
    return with_roster.select(*flagged.columns, (both & ~F.col("_in_right")).alias("is_virtual"))


def missing_enrollment(flagged: DataFrame) -> DataFrame:
    """Active assets of any category that no enrollment record pairs with."""
    return flagged.where("is_missing").select("serial_number", "asset_status", "Assigned_To_ID")


def ghost_devices(flagged: DataFrame) -> DataFrame:
    """Stored, retired or lost assets that still have an enrollment record."""
    return flagged.where("is_ghost").select("serial_number", "asset_status", "Primary_User")


def user_mismatch(flagged: DataFrame) -> DataFrame:
    """Paired rows whose owner and enrolled user differ or are unknown."""
    return flagged.where("is_mismatch").select("serial_number", "asset_status", "Assigned_To_ID", "Primary_User")


def virtual_employees(flagged: DataFrame) -> DataFrame:
    """Paired rows whose enrolled user is on no roster row."""
    return flagged.where("is_virtual").select("serial_number", "asset_status", "Assigned_To_ID", "Primary_User")


def serial_key(c):
    """A serial compared loosely: leading and trailing spaces removed, upper case."""
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))


def serial_near_matches(assets_clean: DataFrame, enrollment: DataFrame, **join_opts) -> DataFrame:
    """Enrollment rows without an exact asset serial that match one loosely.

    An enrollment row qualifies when no asset has exactly its serial but some
    asset's serial equals it after trimming spaces and upper-casing. One row per
    such (enrollment row, asset row) pair. These are export typos rather than
    unknown devices.
    """
    asset_serials = assets_clean.where(F.col("serial_number").isNotNull()).select(
        F.col("serial_number").alias("_exact")
    ).distinct()
    e = enrollment.where(F.col("serial_number").isNotNull()).select(
        F.col("serial_number").alias("enrollment_serial_number"), "Primary_User"
    )
    unmatched = skew_safe_join(e, asset_serials, "enrollment_serial_number", "_exact", "left", **join_opts).where(
        ~F.col("_in_right")
    ).select("enrollment_serial_number", "Primary_User", serial_key("enrollment_serial_number").alias("_loose_e"))
    a = assets_clean.where(F.col("serial_number").isNotNull()).select(
        F.col("serial_number").alias("asset_serial_number"), "asset_id", "Assigned_To_ID",
        serial_key("serial_number").alias("_loose_a"),
    )
    pairs = skew_safe_join(unmatched, a, "_loose_e", "_loose_a", "inner", **join_opts)
    return pairs.select("enrollment_serial_number", "asset_serial_number", "asset_id", "Primary_User", "Assigned_To_ID")


def disabled_owner_assets(assets_clean: DataFrame, employees_clean: DataFrame, **join_opts) -> DataFrame:
    """Active assets assigned to a roster row whose status is 'Disabled'.

    Devices still held by people who left. The owner id is compared exactly;
    an employee listed twice (a transfer) gives one row per Disabled listing.
    """
    active = assets_clean.where(F.col("asset_status").isin(*ACTIVE_STATUSES)).select(
        "asset_id", "serial_number", "asset_status", "Assigned_To_ID"
    )
    disabled = employees_clean.where(F.col("status") == F.lit("Disabled")).select(
        F.col("Employee_ID").alias("_owner_id"), "department", "full_name"
    )
    joined = skew_safe_join(active, disabled, "Assigned_To_ID", "_owner_id", "inner", **join_opts)
    return joined.select("asset_id", "serial_number", "asset_status", "Assigned_To_ID", "department", "full_name")


def multi_device_owners(assets_clean: DataFrame, employees_clean: DataFrame, min_devices: int = 2) -> DataFrame:
    """Owners holding at least ``min_devices`` active devices of one category.

    One row per (Assigned_To_ID, device_category) with the number of distinct
    active asset ids (copies of an asset row count once) and whether the owner
    id is on the roster. Pool accounts and people who never returned a device
    both show up here. Rows without an owner are left out; a NULL category is
    its own group.
    """
    active = assets_clean.where(
        F.col("asset_status").isin(*ACTIVE_STATUSES) & F.col("Assigned_To_ID").isNotNull()
    ).select("Assigned_To_ID", "device_category", "asset_id")
    groups = (
        active.distinct()
        .groupBy("Assigned_To_ID", "device_category")
        .agg(F.count(F.lit(1)).cast("bigint").alias("active_devices"))
        .where(F.col("active_devices") >= F.lit(min_devices))
    )
    roster = employees_clean.select(F.col("Employee_ID").alias("_roster_id")).distinct()
    joined = groups.join(roster, groups["Assigned_To_ID"] == roster["_roster_id"], "left")
    return joined.select(
        "Assigned_To_ID", "device_category", "active_devices", F.col("_roster_id").isNotNull().alias("on_roster")
    )
