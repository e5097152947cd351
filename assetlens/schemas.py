"""Declared schemas of the raw extracts and the values the audit rules test.

The status, category and label texts below are the business vocabulary of the
asset register and the audit; they are compared exactly (case and spaces matter).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw asset register, in staging column order.
STG_ASSETS_SCHEMA = T.StructType(
    [
        T.StructField("asset_id", T.StringType()),
        T.StructField("device_category", T.StringType()),
        T.StructField("manufacturer", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("serial_number", T.StringType()),
        T.StructField("purchase_date", T.StringType()),
        T.StructField("warranty_end_date", T.StringType()),
        T.StructField("eol_date", T.StringType()),
        T.StructField("eos_date", T.StringType()),
        T.StructField("physical_location", T.StringType()),
        T.StructField("asset_status", T.StringType()),
        T.StructField("purchase_price_usd", T.DoubleType()),
        T.StructField("depreciation_rate", T.DoubleType()),
        T.StructField("replacement_cost", T.DoubleType()),
        T.StructField("maintenance_cost", T.DoubleType()),
        T.StructField("operating_system", T.StringType()),
        T.StructField("Assigned_To_ID", T.StringType()),
        T.StructField("Campus", T.StringType()),
    ]
)

# Raw employee roster.
DIM_EMPLOYEES_SCHEMA = T.StructType(
    [
        T.StructField("Employee_ID", T.StringType()),
        T.StructField("Full_Name", T.StringType()),
        T.StructField("Department", T.StringType()),
        T.StructField("Position", T.StringType()),
        T.StructField("Join_Date", T.StringType()),
        T.StructField("Status", T.StringType()),
    ]
)

# Raw MDM enrollment export.
STG_ENROLLMENT_SCHEMA = T.StructType(
    [
        T.StructField("serial_number", T.StringType()),
        T.StructField("Primary_User", T.StringType()),
        T.StructField("Entra_Join_Type", T.StringType()),
        T.StructField("Windows_Device_Autopilot", T.BooleanType()),
        T.StructField("Windows_Autopilot_Profile", T.StringType()),
        T.StructField("ASM_State", T.StringType()),
        T.StructField("OS", T.StringType()),
    ]
)

RAW_SCHEMAS = {
    "stg_assets": STG_ASSETS_SCHEMA,
    "dim_employees": DIM_EMPLOYEES_SCHEMA,
    "stg_enrollment": STG_ENROLLMENT_SCHEMA,
}

ASSET_DATE_COLUMNS = ("purchase_date", "warranty_end_date", "eol_date", "eos_date")
ASSET_DOUBLE_COLUMNS = ("purchase_price_usd", "depreciation_rate", "replacement_cost", "maintenance_cost")
ENROLLMENT_PROFILE_COLUMNS = (
    "Entra_Join_Type",
    "Windows_Device_Autopilot",
    "Windows_Autopilot_Profile",
    "ASM_State",
    "OS",
)

# Asset statuses: a device in use or being repaired is active; stored, retired
# and lost devices are inactive.
ACTIVE_STATUSES = ("In_Use", "Under_Maintenance")
INACTIVE_STATUSES = ("In_Storage", "Retired", "Lost")
RETIRED_STATUS = "Retired"

# Device categories the MDM system is expected to enroll.
MANAGED_CATEGORIES = ("Laptop", "Desktop")

# Audit labels of the reconciliation view.
LABEL_UNKNOWN_ASSET = "Unknown Asset (Enrollment only)"
LABEL_GHOST = "Ghost Device"
LABEL_OUT_OF_SCOPE = "Out Of Enrollment Scope"
LABEL_MISSING = "Missing Enrollment (Active Device)"
LABEL_HEALTHY_STORAGE = "Healthy (Asset in Storage)"
LABEL_HEALTHY = "Healthy"
LABEL_MISMATCH = "Mismatch User"

# Presence tags of the notebook-style merge.
MERGE_BOTH = "Both"
MERGE_ASSET_ONLY = "Asset Only"
MERGE_ENROLLMENT_ONLY = "Enrollment Only"

# Depreciation bands by exact device category: (low, width); a draw is
# low + u * width, so Laptop is [0.25, 0.33). Any other category gets the default.
DEPRECIATION_BANDS = {
    "Laptop": (0.25, 0.08),
    "Desktop": (0.20, 0.08),
    "Server": (0.15, 0.10),
    "Network_Device": (0.15, 0.05),
    "IoT": (0.25, 0.15),
}
DEFAULT_DEPRECIATION_RATE = 0.20

# Roster attribute choices used when filling employee columns.
DEPARTMENTS = ("IT", "HR", "Finance", "Sales", "Academic", "Operations")
EMPLOYEE_STATUS_WEIGHTS = (("Working", 0.9), ("Disabled", 0.1))
JOIN_DATE_RANGE = ("2020-01-01", "2025-01-01")

# Id planted for an enrolled user that is on no roster.
UNKNOWN_USER_SENTINEL = "NV-UNKNOWN"


def engine_type_name(data_type: T.DataType) -> str:
    """Engine-neutral type name used by the schema report."""
    names = {
        T.StringType: "string",
        T.DoubleType: "double",
        T.DateType: "date",
        T.BooleanType: "boolean",
        T.LongType: "bigint",
        T.IntegerType: "int",
        T.TimestampType: "timestamp",
    }
    for cls, name in names.items():
        if isinstance(data_type, cls):
            return name
    return data_type.simpleString()
