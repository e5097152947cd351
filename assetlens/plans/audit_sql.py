"""Reference SQL for the reports, written for DuckDB over the raw tables.

Each constant states in plain SQL what one report returns, over views named
``stg_assets``, ``dim_employees`` and ``stg_enrollment``. The test suite runs
them in DuckDB and compares the rows with the Spark jobs. They are independent
statements of the rules, not the code the jobs run.
"""

from __future__ import annotations


def _date(col: str) -> str:
    trimmed = f"trim({col}, ' ')"
    return (
        f"CASE WHEN regexp_full_match({trimmed}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({trimmed}, '%Y-%m-%d') AS DATE) END"
    )


def _no_nan(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"


CLEAN_TABLES = f"""
trf_assets AS (
    SELECT asset_id, device_category, manufacturer, model_name, serial_number,
        {_date('purchase_date')} AS purchase_date,
        {_date('warranty_end_date')} AS warranty_end_date,
        {_date('eol_date')} AS eol_date,
        {_date('eos_date')} AS eos_date,
        physical_location, asset_status,
        {_no_nan('purchase_price_usd')} AS purchase_price_usd,
        {_no_nan('depreciation_rate')} AS depreciation_rate,
        {_no_nan('replacement_cost')} AS replacement_cost,
        {_no_nan('maintenance_cost')} AS maintenance_cost,
        operating_system, Assigned_To_ID, Campus
    FROM stg_assets
),
trf_employees AS (
    SELECT Employee_ID,
        trim(Full_Name, ' ') AS full_name,
        trim(Department, ' ') AS department,
        trim(Position, ' ') AS position,
        {_date('Join_Date')} AS join_date,
        trim(Status, ' ') AS status
    FROM dim_employees
)"""

AUDIT_FACT = """
fct_assets_audit AS (
    SELECT coalesce(a.serial_number, e.serial_number) AS serial_number,
        a.asset_status, a.device_category,
        a.Assigned_To_ID AS asset_owner, e.Primary_User AS enrolled_user,
        CASE
            WHEN a.serial_number IS NULL THEN 'Unknown Asset (Enrollment only)'
            WHEN e.present AND a.asset_status IN ('In_Storage', 'Retired', 'Lost') THEN 'Ghost Device'
            WHEN a.asset_status = 'Retired' OR a.device_category NOT IN ('Laptop', 'Desktop')
                THEN 'Out Of Enrollment Scope'
            WHEN e.present IS NULL THEN
                CASE WHEN a.asset_status IN ('In_Use', 'Under_Maintenance')
                     THEN 'Missing Enrollment (Active Device)' ELSE 'Healthy (Asset in Storage)' END
            WHEN a.Assigned_To_ID IS NULL AND e.Primary_User IS NULL THEN
                CASE WHEN a.asset_status IN ('In_Use', 'Under_Maintenance')
                     THEN 'Healthy' ELSE 'Healthy (Asset in Storage)' END
            WHEN a.Assigned_To_ID IS DISTINCT FROM e.Primary_User THEN 'Mismatch User'
            ELSE 'Healthy'
        END AS audit_status,
        e.Entra_Join_Type, e.OS, e.present AS enrolled
    FROM trf_assets a
    FULL OUTER JOIN (SELECT *, TRUE AS present FROM stg_enrollment) e
        ON a.serial_number = e.serial_number
)"""

MERGED = """
merged AS (
    SELECT coalesce(a.serial_number, e.serial_number) AS serial_number,
        a.asset_id, a.device_category, a.asset_status, a.purchase_price_usd, a.Assigned_To_ID,
        e.Primary_User,
        CASE WHEN a.present AND e.present THEN 'Both'
             WHEN a.present THEN 'Asset Only' ELSE 'Enrollment Only' END AS merge_type
    FROM (SELECT *, TRUE AS present FROM trf_assets) a
    FULL OUTER JOIN (SELECT *, TRUE AS present FROM stg_enrollment) e
        ON a.serial_number IS NOT DISTINCT FROM e.serial_number
),
attached AS (
    SELECT m.*, emp.department, emp.full_name, emp.status AS employee_status
    FROM merged m
    LEFT JOIN trf_employees emp ON m.Assigned_To_ID IS NOT DISTINCT FROM emp.Employee_ID
),
flagged AS (
    SELECT attached.*,
        coalesce(merge_type = 'Asset Only' AND asset_status IN ('In_Use', 'Under_Maintenance'), FALSE) AS is_missing,
        coalesce(merge_type = 'Both' AND asset_status IN ('In_Storage', 'Retired', 'Lost'), FALSE) AS is_ghost,
        merge_type = 'Both' AND (Assigned_To_ID IS NULL OR Primary_User IS NULL OR Assigned_To_ID <> Primary_User)
            AS is_mismatch,
        merge_type = 'Both' AND NOT EXISTS (
            SELECT 1 FROM trf_employees r WHERE r.Employee_ID = attached.Primary_User) AS is_virtual
    FROM attached
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


CLEAN_ASSETS_SQL = _with(CLEAN_TABLES) + "\nSELECT * FROM trf_assets"
CLEAN_EMPLOYEES_SQL = _with(CLEAN_TABLES) + "\nSELECT * FROM trf_employees"
NORMALIZED_ENROLLMENT_SQL = """
SELECT serial_number, Primary_User AS primary_user, Entra_Join_Type AS entra_join_type,
    Windows_Device_Autopilot AS windows_device_autopilot,
    Windows_Autopilot_Profile AS windows_autopilot_profile, ASM_State AS asm_state, OS AS os
FROM stg_enrollment"""

INVALID_DATES_SQL = (
    "WITH texts AS ("
    + " UNION ALL ".join(
        f"SELECT 'stg_assets' AS table_name, asset_id AS row_id, '{c}' AS column_name, {c} AS value FROM stg_assets"
        for c in ("purchase_date", "warranty_end_date", "eol_date", "eos_date")
    )
    + " UNION ALL SELECT 'dim_employees', Employee_ID, 'Join_Date', Join_Date FROM dim_employees)\n"
    + f"SELECT * FROM texts WHERE value IS NOT NULL AND value <> '' AND ({_date('value')}) IS NULL"
)

ASSET_COLUMNS = (
    "asset_id", "device_category", "manufacturer", "model_name", "serial_number", "purchase_date",
    "warranty_end_date", "eol_date", "eos_date", "physical_location", "asset_status",
    "purchase_price_usd", "depreciation_rate", "replacement_cost", "maintenance_cost",
    "operating_system", "Assigned_To_ID", "Campus",
)
ENROLLMENT_COLUMNS = (
    "serial_number", "Primary_User", "Entra_Join_Type", "Windows_Device_Autopilot",
    "Windows_Autopilot_Profile", "ASM_State", "OS",
)
EMPLOYEE_COLUMNS = ("Employee_ID", "Full_Name", "Department", "Position", "Join_Date", "Status")


def _row(cols) -> str:
    return "ROW(" + ", ".join(cols) + ")"


DUPLICATE_KEYS_SQL = f"""
WITH keyed AS (
    SELECT 'stg_assets' AS table_name, 'serial_number' AS column_name, serial_number AS key_value,
        {_row(ASSET_COLUMNS)} AS whole FROM stg_assets
    UNION ALL BY NAME
    SELECT 'stg_enrollment' AS table_name, 'serial_number' AS column_name, serial_number AS key_value,
        {_row(ENROLLMENT_COLUMNS)} AS whole2 FROM stg_enrollment
    UNION ALL BY NAME
    SELECT 'dim_employees' AS table_name, 'Employee_ID' AS column_name, Employee_ID AS key_value,
        {_row(EMPLOYEE_COLUMNS)} AS whole3 FROM dim_employees
)
SELECT table_name, column_name, key_value, CAST(count(*) AS BIGINT) AS rows,
    CAST(count(DISTINCT coalesce(CAST(whole AS VARCHAR), '') || coalesce(CAST(whole2 AS VARCHAR), '')
        || coalesce(CAST(whole3 AS VARCHAR), '')) AS BIGINT) AS distinct_rows
FROM keyed WHERE key_value IS NOT NULL
GROUP BY ALL HAVING count(*) > 1"""

RECONCILE_OUTER_SQL = _with(CLEAN_TABLES) + """
SELECT coalesce(a.serial_number, e.serial_number) AS serial_number,
    a.serial_number AS asset_serial_number, e.serial_number AS enrollment_serial_number,
    a.asset_id, a.device_category, a.asset_status, a.Assigned_To_ID,
    e.Primary_User, e.Entra_Join_Type, e.OS
FROM trf_assets a FULL OUTER JOIN stg_enrollment e ON a.serial_number = e.serial_number"""

ASSET_AUDIT_SQL = _with(CLEAN_TABLES, AUDIT_FACT) + """
SELECT serial_number, asset_status, device_category, asset_owner, enrolled_user, audit_status
FROM fct_assets_audit"""

AUDIT_STATUS_COUNTS_SQL = _with(CLEAN_TABLES, AUDIT_FACT) + """
SELECT audit_status, CAST(count(*) AS BIGINT) AS count FROM fct_assets_audit GROUP BY audit_status"""

MERGE_WITH_PRESENCE_SQL = _with(CLEAN_TABLES, MERGED) + "\nSELECT * FROM merged"
ATTACH_OWNER_SQL = _with(CLEAN_TABLES, MERGED) + "\nSELECT * FROM attached"
MISSING_ENROLLMENT_SQL = _with(CLEAN_TABLES, MERGED) + "\nSELECT serial_number, asset_status, Assigned_To_ID FROM flagged WHERE is_missing"
GHOST_DEVICES_SQL = _with(CLEAN_TABLES, MERGED) + "\nSELECT serial_number, asset_status, Primary_User FROM flagged WHERE is_ghost"
USER_MISMATCH_SQL = _with(CLEAN_TABLES, MERGED) + """
SELECT serial_number, asset_status, Assigned_To_ID, Primary_User FROM flagged WHERE is_mismatch"""
VIRTUAL_EMPLOYEES_SQL = _with(CLEAN_TABLES, MERGED) + """
SELECT serial_number, asset_status, Assigned_To_ID, Primary_User FROM flagged WHERE is_virtual"""

ISSUE_SUMMARY_SQL = _with(CLEAN_TABLES, MERGED) + """,
totals AS (SELECT (SELECT count(*) FROM trf_assets) AS assets, (SELECT count(*) FROM stg_enrollment) AS records),
f AS (SELECT count_if(is_missing) AS m, count_if(is_ghost) AS g, count_if(is_mismatch) AS x,
             count_if(is_virtual) AS v FROM flagged)
SELECT 'Total Assets Evaluated' AS issue, CAST(assets AS BIGINT) AS count, CAST(NULL AS DOUBLE) AS pct FROM totals
UNION ALL SELECT 'Total Enrollment Records', CAST(records AS BIGINT), NULL FROM totals
UNION ALL SELECT 'Missing Enrollment', CAST(m AS BIGINT),
    CASE WHEN assets > 0 THEN round_even(100.0 * m / assets, 1) END FROM f, totals
UNION ALL SELECT 'Ghost Devices', CAST(g AS BIGINT),
    CASE WHEN assets > 0 THEN round_even(100.0 * g / assets, 1) END FROM f, totals
UNION ALL SELECT 'Mismatch User', CAST(x AS BIGINT), NULL FROM f
UNION ALL SELECT 'Virtual Employee', CAST(v AS BIGINT), NULL FROM f"""

DEPARTMENT_INVESTMENT_SQL = _with(CLEAN_TABLES, MERGED) + """
SELECT department, CAST(count(serial_number) AS BIGINT) AS asset_count,
    coalesce(CAST(sum(CAST(purchase_price_usd AS DECIMAL(18, 4))) AS DOUBLE), 0.0) AS total_investment_usd
FROM attached WHERE department IS NOT NULL GROUP BY department"""

OWNER_FINDINGS_SQL = _with(CLEAN_TABLES, MERGED) + """
SELECT department, CAST(count(*) AS BIGINT) AS rows,
    CAST(count_if(is_missing) AS BIGINT) AS missing, CAST(count_if(is_ghost) AS BIGINT) AS ghost,
    CAST(count_if(is_mismatch) AS BIGINT) AS mismatch, CAST(count_if(is_virtual) AS BIGINT) AS virtual
FROM flagged GROUP BY department"""

ISSUE_PREVIEW_SQL = _with(CLEAN_TABLES, MERGED) + """,
m AS (SELECT 'missing' AS finding, serial_number, asset_status, Assigned_To_ID AS "user" FROM flagged WHERE is_missing),
g AS (SELECT 'ghost' AS finding, serial_number, asset_status, Primary_User AS "user" FROM flagged WHERE is_ghost),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY finding ORDER BY serial_number COLLATE "C" NULLS LAST,
        "user" COLLATE "C" NULLS LAST, asset_status COLLATE "C" NULLS LAST) AS INTEGER) AS rank
      FROM (SELECT * FROM m UNION ALL SELECT * FROM g))
SELECT finding, rank, serial_number, asset_status, "user" FROM r WHERE rank <= 5"""

TOP_PRICED_SQL = _with(CLEAN_TABLES) + """
SELECT CAST(row_number() OVER (ORDER BY purchase_price_usd DESC NULLS LAST, asset_id COLLATE "C") AS INTEGER) AS rank,
    asset_id, serial_number, device_category, purchase_price_usd, asset_status
FROM trf_assets
ORDER BY purchase_price_usd DESC NULLS LAST, asset_id COLLATE "C" LIMIT 5"""

STATUS_VALUE_COUNTS_SQL = _with(CLEAN_TABLES) + """
SELECT asset_status, CAST(count(*) AS BIGINT) AS count FROM trf_assets
WHERE asset_status IS NOT NULL GROUP BY asset_status"""

ROW_COUNTS_SQL = """
SELECT 'trf_assets' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM stg_assets
UNION ALL SELECT 'stg_enrollment', CAST(count(*) AS BIGINT) FROM stg_enrollment
UNION ALL SELECT 'trf_employees', CAST(count(*) AS BIGINT) FROM dim_employees"""


def _null_counts(table: str, columns: list[str]) -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(count_if({c} IS NULL) AS BIGINT) AS null_count FROM {table}"
        for c in columns
    )
    return parts


NULL_PROFILE_SQL = _with(CLEAN_TABLES) + "\nSELECT * FROM (" + " UNION ALL ".join(
    [
        _null_counts(
            "trf_assets",
            [
                "asset_id", "device_category", "manufacturer", "model_name", "serial_number", "purchase_date",
                "warranty_end_date", "eol_date", "eos_date", "physical_location", "asset_status",
                "purchase_price_usd", "depreciation_rate", "replacement_cost", "maintenance_cost",
                "operating_system", "Assigned_To_ID", "Campus",
            ],
        ),
        _null_counts(
            "stg_enrollment",
            ["serial_number", "Primary_User", "Entra_Join_Type", "Windows_Device_Autopilot",
             "Windows_Autopilot_Profile", "ASM_State", "OS"],
        ),
        _null_counts("trf_employees", ["Employee_ID", "full_name", "department", "position", "join_date", "status"]),
    ]
) + ") WHERE null_count > 0"


POOLS_SQL = _with(CLEAN_TABLES) + """
SELECT asset_id, serial_number, device_category, asset_status, Assigned_To_ID,
    CASE WHEN asset_status IN ('In_Use', 'Under_Maintenance') THEN 'active' ELSE 'not_active' END AS pool
FROM trf_assets WHERE device_category IN ('Laptop', 'Desktop')"""

# Missing-value tokens of the CSV extracts.
_NA = (
    "'#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', "
    "'<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"
)


def _csv_text(col: str) -> str:
    return f"CASE WHEN {col} = '' OR {col} IN ({_NA}) THEN NULL ELSE {col} END AS {col}"


def _csv_read(table: str, columns, doubles=(), booleans=()) -> str:
    parts = []
    for c in columns:
        if c in doubles:
            parts.append(f"{_no_nan(c)} AS {c}")
        elif c in booleans:
            parts.append(c)
        else:
            parts.append(_csv_text(c))
    return f"SELECT {', '.join(parts)} FROM {table}"


CSV_ENROLLMENT_SQL = _csv_read("stg_enrollment", ENROLLMENT_COLUMNS, booleans=("Windows_Device_Autopilot",))

MART_OVERVIEW_SQL = _with(CLEAN_TABLES, AUDIT_FACT) + """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM trf_assets) AS asset_count,
    (SELECT CAST(count(*) AS BIGINT) FROM trf_assets WHERE asset_status IN ('In_Use', 'Under_Maintenance')) AS active_count,
    (SELECT coalesce(CAST(sum(CAST(purchase_price_usd AS DECIMAL(18, 4))) AS DOUBLE), 0.0) FROM trf_assets) AS purchase_total,
    (SELECT CASE WHEN count(*) > 0 THEN count_if(starts_with(audit_status, 'Healthy')) / count(*) END
     FROM fct_assets_audit) AS healthy_share"""

MART_AUDIT_SQL = _with(CLEAN_TABLES, AUDIT_FACT) + """
SELECT device_category, audit_status, CAST(count(*) AS BIGINT) AS count,
    count(*) / sum(count(*)) OVER (PARTITION BY device_category) AS share
FROM fct_assets_audit GROUP BY device_category, audit_status"""

MART_LIFECYCLE_SQL = _with(CLEAN_TABLES) + """
SELECT device_category, manufacturer,
    CAST(floor(date_diff('day', purchase_date, DATE '2027-01-01') / 365) AS INTEGER) AS age_years,
    CAST(count(*) AS BIGINT) AS count, coalesce(CAST(sum(CAST(purchase_price_usd AS DECIMAL(18, 4))) AS DOUBLE), 0.0) AS cost
FROM trf_assets GROUP BY ALL"""

MART_ENROLLMENT_SQL = _with(CLEAN_TABLES, AUDIT_FACT) + """
SELECT Entra_Join_Type, OS, CAST(count(*) AS BIGINT) AS devices,
    CAST(count_if(audit_status = 'Ghost Device') AS BIGINT) AS ghost,
    CAST(count_if(audit_status = 'Mismatch User') AS BIGINT) AS mismatch,
    CAST(count_if(audit_status = 'Unknown Asset (Enrollment only)') AS BIGINT) AS unknown
FROM fct_assets_audit WHERE enrolled GROUP BY ALL"""

MART_ASSIGNMENT_SQL = _with(CLEAN_TABLES) + """
SELECT e.department, e.Employee_ID, CAST(count(*) AS BIGINT) AS assets, coalesce(CAST(sum(CAST(a.purchase_price_usd AS DECIMAL(18, 4))) AS DOUBLE), 0.0) AS cost
FROM trf_assets a JOIN trf_employees e ON a.Assigned_To_ID = e.Employee_ID GROUP BY ALL"""


def _count_of(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS mart_name, CAST(count(*) AS BIGINT) AS rows FROM ({sql})"


DASHBOARD_ROWS_SQL = " UNION ALL ".join(
    _count_of(n, s)
    for n, s in (
        ("mart_overview", MART_OVERVIEW_SQL),
        ("mart_audit", MART_AUDIT_SQL),
        ("mart_lifecycle", MART_LIFECYCLE_SQL),
        ("mart_enrollment", MART_ENROLLMENT_SQL),
        ("mart_assignment", MART_ASSIGNMENT_SQL),
    )
)

STAGING_ROWS_SQL = """
SELECT 'stg_assets' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM stg_assets
UNION ALL SELECT 'dim_employees', CAST(count(*) AS BIGINT) FROM dim_employees
UNION ALL SELECT 'stg_enrollment', CAST(count(*) AS BIGINT) FROM stg_enrollment"""

PUBLISHED_ROWS_SQL = _with(CLEAN_TABLES, AUDIT_FACT) + """
SELECT 'trf_assets' AS view_name, CAST(count(*) AS BIGINT) AS rows FROM trf_assets
UNION ALL SELECT 'trf_employees', CAST(count(*) AS BIGINT) FROM trf_employees
UNION ALL SELECT 'fct_assets_audit', CAST(count(*) AS BIGINT) FROM fct_assets_audit"""

PRICES = "prices AS (SELECT purchase_price_usd AS v FROM trf_assets WHERE purchase_price_usd IS NOT NULL)"

PRICE_HISTOGRAM_SQL = _with(CLEAN_TABLES, PRICES) + """,
s AS (SELECT count(*) AS n, min(v) AS lo, max(v) AS hi FROM prices),
r AS (SELECT CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS m,
             CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS mx FROM s WHERE n > 0),
w AS (SELECT m, (mx - m) / 30 AS w FROM r),
binned AS (SELECT CAST(least(floor((v - m) / w), 29) AS INTEGER) AS bin FROM prices, w),
counts AS (SELECT bin, count(*) AS c FROM binned GROUP BY bin)
SELECT CAST(g.range AS INTEGER) AS bin, m + g.range * w AS lo, m + (g.range + 1) * w AS hi,
    CAST(coalesce(c, 0) AS BIGINT) AS count
FROM w CROSS JOIN range(30) g LEFT JOIN counts ON counts.bin = g.range"""

PRICE_DENSITY_SQL = _with(CLEAN_TABLES, PRICES) + """,
s AS (SELECT count(*) AS n, min(v) AS m, max(v) AS mx, stddev_samp(v) AS sd FROM prices),
p AS (SELECT n, m, mx, sd * pow(n, -0.2) AS h, (mx - m) / 30 AS w FROM s WHERE n >= 2 AND sd > 0),
g AS (SELECT CAST(range AS INTEGER) AS point, m + range * (mx - m) / 199 AS x FROM p CROSS JOIN range(200)),
d AS (SELECT g.point, g.x, sum(exp(-0.5 * pow((g.x - prices.v) / p.h, 2))) / (p.n * p.h * sqrt(2 * pi())) AS density
      FROM g CROSS JOIN p CROSS JOIN prices GROUP BY g.point, g.x, p.n, p.h)
SELECT d.point, d.x, d.density, d.density * p.n * p.w AS scaled FROM d CROSS JOIN p"""

PRICE_BOX_SQL = _with(CLEAN_TABLES, PRICES) + """,
q AS (SELECT count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM prices),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q),
wk AS (SELECT f.*, (SELECT min(v) FROM prices WHERE v >= lf) AS whisker_lo,
              (SELECT max(v) FROM prices WHERE v <= hf) AS whisker_hi FROM f)
SELECT CAST(n AS BIGINT) AS n, q1, median, q3, whisker_lo, whisker_hi,
    CAST((SELECT count(*) FROM prices WHERE v < whisker_lo OR v > whisker_hi) AS BIGINT) AS outliers FROM wk"""

PRICE_OUTLIERS_SQL = _with(CLEAN_TABLES, PRICES) + """,
q AS (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM prices),
wk AS (SELECT (SELECT min(v) FROM prices, q WHERE v >= q1 - 1.5 * (q3 - q1)) AS wl,
              (SELECT max(v) FROM prices, q WHERE v <= q3 + 1.5 * (q3 - q1)) AS wh)
SELECT asset_id, serial_number, device_category, purchase_price_usd FROM trf_assets, wk
WHERE purchase_price_usd < wl OR purchase_price_usd > wh"""


def _schema_values() -> str:
    from assetlens.schemas import DIM_EMPLOYEES_SCHEMA, STG_ASSETS_SCHEMA, STG_ENROLLMENT_SCHEMA, engine_type_name

    cleaned_employees = [("Employee_ID", "string"), ("full_name", "string"), ("department", "string"),
                         ("position", "string"), ("join_date", "date"), ("status", "string")]
    dates = {"purchase_date", "warranty_end_date", "eol_date", "eos_date"}
    rows = []
    for pos, f in enumerate(STG_ASSETS_SCHEMA.fields, 1):
        rows.append(("trf_assets", pos, f.name, "date" if f.name in dates else engine_type_name(f.dataType)))
    for pos, f in enumerate(STG_ENROLLMENT_SCHEMA.fields, 1):
        rows.append(("stg_enrollment", pos, f.name, engine_type_name(f.dataType)))
    for pos, (name, typ) in enumerate(cleaned_employees, 1):
        rows.append(("trf_employees", pos, name, typ))
    assert len(DIM_EMPLOYEES_SCHEMA.fields) == len(cleaned_employees)
    return ", ".join(f"('{t}', {p}, '{c}', '{d}', 'YES')" for t, p, c, d in rows)


SCHEMA_REPORT_SQL = (
    "SELECT table_name, CAST(position AS INTEGER) AS position, column_name, data_type, is_nullable FROM (VALUES "
    + _schema_values()
    + ") AS s(table_name, position, column_name, data_type, is_nullable)"
)

INVENTORY_REPORT_SQL = _with(CLEAN_TABLES, AUDIT_FACT) + f""",
schema_rows AS ({SCHEMA_REPORT_SQL})
SELECT 'schema' AS section, table_name, column_name AS item, position, data_type, CAST(NULL AS BIGINT) AS value
FROM schema_rows
UNION ALL SELECT 'rows', 'trf_assets', '*', NULL, NULL, count(*) FROM trf_assets
UNION ALL SELECT 'rows', 'stg_enrollment', '*', NULL, NULL, count(*) FROM stg_enrollment
UNION ALL SELECT 'rows', 'trf_employees', '*', NULL, NULL, count(*) FROM trf_employees
UNION ALL SELECT 'nulls', table_name, column_name, NULL, NULL, null_count FROM ({NULL_PROFILE_SQL[NULL_PROFILE_SQL.index('SELECT * FROM ('):]})
UNION ALL SELECT 'audit', 'fct_assets_audit', audit_status, NULL, NULL, count(*) FROM fct_assets_audit GROUP BY audit_status"""

SERIAL_NEAR_MATCHES_SQL = _with(CLEAN_TABLES) + """
SELECT e.serial_number AS enrollment_serial_number, a.serial_number AS asset_serial_number, a.asset_id,
    e.Primary_User, a.Assigned_To_ID
FROM stg_enrollment e
JOIN trf_assets a ON upper(trim(e.serial_number, ' ')) = upper(trim(a.serial_number, ' '))
WHERE e.serial_number IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM trf_assets x WHERE x.serial_number = e.serial_number)"""

DISABLED_OWNER_ASSETS_SQL = _with(CLEAN_TABLES) + """
SELECT a.asset_id, a.serial_number, a.asset_status, a.Assigned_To_ID, e.department, e.full_name
FROM trf_assets a JOIN trf_employees e ON a.Assigned_To_ID = e.Employee_ID
WHERE a.asset_status IN ('In_Use', 'Under_Maintenance') AND e.status = 'Disabled'"""

WARRANTY_EXPIRY_SQL = _with(CLEAN_TABLES) + """
SELECT device_category, Campus, CAST(count(*) AS BIGINT) AS active_assets,
    CAST(count(*) FILTER (WHERE warranty_end_date < DATE '2027-01-01') AS BIGINT) AS warranty_expired,
    CAST(count(*) FILTER (WHERE warranty_end_date >= DATE '2027-01-01'
        AND warranty_end_date < DATE '2027-01-01' + INTERVAL 90 DAY) AS BIGINT) AS warranty_expiring,
    CAST(count(*) FILTER (WHERE eos_date < DATE '2027-01-01') AS BIGINT) AS support_ended,
    coalesce(CAST(sum(CAST(CASE WHEN eos_date < DATE '2027-01-01' THEN replacement_cost END AS DECIMAL(18, 4))) AS DOUBLE), 0.0) AS replacement_at_risk
FROM trf_assets WHERE asset_status IN ('In_Use', 'Under_Maintenance') GROUP BY ALL"""

MULTI_DEVICE_OWNERS_SQL = _with(CLEAN_TABLES) + """,
a AS (SELECT DISTINCT Assigned_To_ID, device_category, asset_id FROM trf_assets
      WHERE asset_status IN ('In_Use', 'Under_Maintenance') AND Assigned_To_ID IS NOT NULL),
g AS (SELECT Assigned_To_ID, device_category, CAST(count(*) AS BIGINT) AS active_devices
      FROM a GROUP BY Assigned_To_ID, device_category HAVING count(*) >= 2)
SELECT g.Assigned_To_ID, g.device_category, g.active_devices,
    EXISTS (SELECT 1 FROM trf_employees e WHERE e.Employee_ID = g.Assigned_To_ID) AS on_roster
FROM g"""

REPLACEMENT_FORECAST_SQL = _with(CLEAN_TABLES) + """,
due AS (SELECT DISTINCT asset_id, device_category, eol_date, replacement_cost FROM trf_assets
        WHERE asset_status IN ('In_Use', 'Under_Maintenance')
          AND eol_date >= DATE '2027-01-01' AND eol_date < DATE '2029-01-01')
SELECT device_category, CAST(date_trunc('quarter', eol_date) AS DATE) AS quarter_start,
    CAST(count(*) AS BIGINT) AS assets, coalesce(CAST(sum(CAST(replacement_cost AS DECIMAL(18, 4))) AS DOUBLE), 0.0) AS replacement_cost
FROM due GROUP BY ALL"""

DEPRECIATION_SCHEDULE_SQL = _with(CLEAN_TABLES) + """
, bought AS (
    SELECT DISTINCT asset_id, device_category, purchase_date AS bought_on, purchase_price_usd AS price, depreciation_rate AS rate
    FROM trf_assets WHERE purchase_date IS NOT NULL AND purchase_price_usd IS NOT NULL AND depreciation_rate IS NOT NULL),
yearly AS (
    SELECT device_category, y AS year, price, bought_on,
        price * greatest(0, 1 - rate * date_diff('day', bought_on, make_date(y, 12, 31)) / 365) AS book,
        price * greatest(0, 1 - rate * date_diff('day', bought_on, make_date(y - 1, 12, 31)) / 365) AS book_before
    FROM bought, range(1900, 2027) years(y) WHERE y >= year(bought_on))
SELECT device_category, CAST(year AS INTEGER) AS year, count(*) AS assets, CAST(sum(CAST(price AS DECIMAL(18, 4))) AS DOUBLE) AS purchase_value,
    CAST(sum(CAST(CASE WHEN year(bought_on) = year THEN price ELSE book_before END - book AS DECIMAL(28, 10))) AS DOUBLE) AS depreciation,
    CAST(sum(CAST(book AS DECIMAL(28, 10))) AS DOUBLE) AS book_value
FROM yearly GROUP BY ALL"""

DEVICE_CUSTODY_SQL = """
WITH used AS (
    SELECT DISTINCT checkin_id, serial_number, signed_in_user AS user_id, checked_in_at AS seen FROM mdm_checkins
    WHERE received_at BETWEEN checked_in_at AND checked_in_at + INTERVAL 30 DAY
        AND serial_number IS NOT NULL AND signed_in_user <> ''),
changes AS (
    SELECT *, CASE WHEN lag(user_id) OVER w = user_id THEN 0 ELSE 1 END AS starts
    FROM used WINDOW w AS (PARTITION BY serial_number ORDER BY seen, checkin_id)),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY serial_number ORDER BY seen, checkin_id) AS custody_no FROM changes),
runs AS (
    SELECT serial_number, CAST(custody_no AS BIGINT) AS custody_no, user_id, min(seen) AS first_seen, max(seen) AS last_seen,
        count(*) AS checkins
    FROM numbered GROUP BY ALL)
SELECT serial_number, custody_no, user_id, first_seen, last_seen,
    lead(first_seen) OVER (PARTITION BY serial_number ORDER BY custody_no) AS handed_over_at, checkins
FROM runs"""

LAST_SEEN_SQL = """
WITH ranked AS (
    SELECT serial_number, checked_in_at AS last_seen, signed_in_user AS last_user,
        row_number() OVER (PARTITION BY serial_number ORDER BY checked_in_at DESC, checkin_id DESC) AS place
    FROM mdm_checkins WHERE received_at BETWEEN checked_in_at AND checked_in_at + INTERVAL 30 DAY),
seen AS (
    SELECT DISTINCT a.asset_id, a.serial_number, a.asset_status, a.Assigned_To_ID, r.last_seen, r.last_user,
        CASE WHEN a.asset_status IN ('In_Use', 'Under_Maintenance') AND a.device_category IN ('Laptop', 'Desktop')
                AND (r.last_seen IS NULL OR r.last_seen < TIMESTAMP '2026-12-02') THEN 'Silent'
            WHEN a.asset_status IN ('In_Storage', 'Retired', 'Lost') AND r.last_seen >= TIMESTAMP '2026-12-02'
                THEN 'Still Online' END AS finding
    FROM stg_assets a LEFT JOIN ranked r ON r.serial_number = a.serial_number AND r.place = 1)
SELECT * FROM seen WHERE finding IS NOT NULL"""

ACTIVE_BY_DEPARTMENT_SQL = _with(CLEAN_TABLES) + """
SELECT a.Campus, e.department, count(DISTINCT a.asset_id) AS devices, min(a.purchase_date) AS oldest_purchase
FROM trf_assets a JOIN trf_employees e ON e.Employee_ID = a.Assigned_To_ID
WHERE a.asset_status IN ('In_Use', 'Under_Maintenance') GROUP BY ALL"""

OWNER_CORRECTIONS_SQL = _with(CLEAN_TABLES) + """,
used AS (
    SELECT DISTINCT checkin_id, serial_number, signed_in_user, checked_in_at FROM mdm_checkins
    WHERE checked_in_at >= TIMESTAMP '2026-12-02' AND received_at BETWEEN checked_in_at AND checked_in_at + INTERVAL 30 DAY
        AND signed_in_user IN (SELECT Employee_ID FROM trf_employees WHERE status = 'Working')),
users AS (
    SELECT serial_number, signed_in_user, count(*) AS user_checkins, max((checked_in_at, checkin_id)) AS latest
    FROM used GROUP BY ALL),
ranked AS (
    SELECT *, CAST(sum(user_checkins) OVER (PARTITION BY serial_number) AS BIGINT) AS all_checkins,
        row_number() OVER (PARTITION BY serial_number ORDER BY user_checkins DESC, latest DESC) AS place
    FROM users)
SELECT DISTINCT a.asset_id, a.serial_number, a.Assigned_To_ID AS recorded_owner, r.signed_in_user AS actual_user,
    r.user_checkins, r.all_checkins
FROM trf_assets a JOIN ranked r ON r.serial_number = a.serial_number AND r.place = 1
WHERE a.asset_status IN ('In_Use', 'Under_Maintenance') AND a.Assigned_To_ID IS DISTINCT FROM r.signed_in_user
    AND a.serial_number IN (SELECT serial_number FROM trf_assets GROUP BY serial_number HAVING count(DISTINCT asset_id) = 1)"""

EOL_REPLACEMENT_SQL = _with(CLEAN_TABLES) + """,
assets AS (SELECT DISTINCT asset_id, device_category, asset_status, Assigned_To_ID, eol_date FROM trf_assets
    WHERE device_category IS NOT NULL),
due AS (
    SELECT *, row_number() OVER (PARTITION BY device_category ORDER BY eol_date, asset_id) AS place
    FROM assets WHERE asset_status IN ('In_Use', 'Under_Maintenance') AND eol_date < DATE '2027-01-01'),
stock AS (
    SELECT *, row_number() OVER (PARTITION BY device_category ORDER BY eol_date DESC, asset_id) AS place
    FROM assets WHERE asset_status = 'In_Storage' AND eol_date >= DATE '2027-01-01')
SELECT due.asset_id, due.device_category, due.Assigned_To_ID, due.eol_date, stock.asset_id AS replacement_id
FROM due LEFT JOIN stock USING (device_category, place)"""


def _repaired_key(column: str) -> str:
    return f"nullif(upper(trim({column}, ' ' || chr(9))), '') AS {column}"


def _repaired_code(column: str, known: str) -> str:
    trimmed = f"trim({column}, ' ' || chr(9))"
    match = f"list_filter({known}, lambda k: lower(k) = replace(lower({trimmed}), ' ', '_'))"
    return f"coalesce({match}[1], {trimmed}) AS {column}"


_FACT_WITH_ID = AUDIT_FACT.replace("SELECT coalesce", "SELECT a.asset_id, coalesce", 1)
SPELLING_REPAIR_SQL = _with(
    CLEAN_TABLES,
    _FACT_WITH_ID,
    f"""
repaired_assets AS (SELECT * REPLACE ({_repaired_key('serial_number')}, {_repaired_key('Assigned_To_ID')},
    {_repaired_code('device_category', "['Laptop', 'Desktop', 'Server', 'Network_Device', 'IoT']")},
    {_repaired_code('asset_status', "['In_Use', 'Under_Maintenance', 'In_Storage', 'Retired', 'Lost']")}) FROM trf_assets),
repaired_enrollment AS (SELECT * REPLACE ({_repaired_key('serial_number')}, {_repaired_key('Primary_User')}) FROM stg_enrollment)""",
    _FACT_WITH_ID.replace("fct_assets_audit", "repaired_audit")
    .replace("trf_assets", "repaired_assets")
    .replace("stg_enrollment", "repaired_enrollment"),
    """
before AS (SELECT DISTINCT asset_id, audit_status FROM fct_assets_audit WHERE asset_id IS NOT NULL),
after AS (SELECT DISTINCT asset_id, audit_status FROM repaired_audit WHERE asset_id IS NOT NULL)""",
) + """
SELECT *, 'gone' AS change FROM (FROM before EXCEPT FROM after)
UNION ALL SELECT *, 'new' FROM (FROM after EXCEPT FROM before)"""
