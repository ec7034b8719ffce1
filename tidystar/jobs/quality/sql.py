"""DuckDB reference SQL for the data quality checks and profiles."""

from tidystar.jobs.crime.sql import CRIME_WIDTHS
from tidystar.jobs.parking.sql import METER_WIDTHS
from tidystar.jobs.social.sql import COUNTRIES, PLATFORMS
from tidystar.jobs.sql import NULL_MARKERS, normalize_name
from tidystar.jobs.traffic.sql import TRAFFIC_WIDTHS

_WIDTHS = {
    "meter_inventory": METER_WIDTHS,
    "crime_incidents": CRIME_WIDTHS,
    "traffic_crashes": TRAFFIC_WIDTHS,
}

CHECK_REQUIRED_VALUES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, row_id, '{column}' AS column_name, batch_date, 1 AS error_code
    FROM {table} WHERE {column} IS NULL"""
    for table, column in (
        ("meter_inventory", "objectid"),
        ("meter_inventory", "street_name"),
        ("traffic_crashes", "case_id"),
    )
)

CHECK_TEXT_WIDTHS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, row_id, '{column}' AS column_name,
        length(rtrim({column}, ' '))::INT AS text_length, {width} AS declared_width
    FROM {table} WHERE text_length > declared_width"""
    for table, widths in _WIDTHS.items()
    for width, columns in widths.items()
    for column in columns.split()
)

CHECK_UNIQUE_KEYS = f"""
SELECT 'crime_incidents' AS table_name, row_id, 'duplicate_key' AS problem, count(*) OVER same AS rows_with_key,
    min(row_id) OVER same AS first_row_id
FROM crime_incidents WINDOW same AS (PARTITION BY {normalize_name('incident_num')}) QUALIFY count(*) OVER same > 1
UNION ALL
SELECT 'meter_inventory', row_id, 'duplicate_key', count(*) OVER meter, min(row_id) OVER meter
FROM meter_inventory WHERE objectid IS NOT NULL
WINDOW meter AS (PARTITION BY objectid, batch_date) QUALIFY count(*) OVER meter > 1
UNION ALL
SELECT 'meter_inventory', row_id, 'null_key', NULL, NULL FROM meter_inventory WHERE objectid IS NULL"""

CHECK_FOREIGN_KEYS = " UNION ALL ".join(
    f"""SELECT '{child}' AS child_table, '{column}' AS child_column, {column} AS key_value,
        '{parent}' AS parent_table, count(*) AS child_rows
    FROM {child} ANTI JOIN {parent} USING ({column}) WHERE {column} IS NOT NULL GROUP BY {column}"""
    for child, column, parent in (
        ("meter_inventory", "street_id", "streets"),
        ("audit_files", "file_category_id", "audit_categories"),
        ("audit_runs", "file_id", "audit_files"),
        ("audit_record_errors", "processing_file_id", "audit_runs"),
        ("audit_column_errors", "record_id", "audit_record_errors"),
        ("audit_column_errors", "error_id", "audit_messages"),
    )
)

UNMAPPED_CODE_REPORT = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, {column} AS raw_value, count(*) AS row_count, min(row_id) AS first_row_id,
        list_filter({code_list}, lambda member: lower(member) = lower(trim({column}, ' ')))[1] AS near_match
    FROM {table} WHERE {column} NOT IN {NULL_MARKERS} AND NOT list_contains({code_list}, {column}) GROUP BY {column}"""
    for table, column, code_list in (
        ("meter_inventory", "on_offstreet_type", "['ON', 'OFF']"),
        ("meter_inventory", "active_meter_flag", "['M', 'T', 'P', 'L', 'U']"),
        ("social_survey", "gender", "['Male', 'Female', 'Other']"),
        ("social_survey", "country", COUNTRIES),
        ("social_survey", "primary_platform", PLATFORMS),
    )
)

COORDINATE_QUALITY_REPORT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, batch_date,
        CASE WHEN y IS NULL OR x IS NULL THEN 'missing' WHEN y = 0 AND x = 0 THEN 'placeholder'
            WHEN abs(y) <= 90 AND abs(x) <= 180 THEN 'usable' WHEN abs(x) <= 90 AND abs(y) <= 180 THEN 'swapped'
            ELSE 'out_of_range' END AS verdict,
        count(*) AS row_count, min(row_id) AS first_row_id
    FROM (SELECT *, {prefix}latitude AS y, {prefix}longitude AS x FROM {table}) GROUP BY ALL"""
    for table, prefix in (
        ("meter_inventory", ""),
        ("crime_incidents", ""),
        ("traffic_crashes", "tb_"),
    )
)

DISTINCT_RECORD_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, batch_date, count(*) AS record_count,
        count(DISTINCT record) AS distinct_records, count(DISTINCT record) FILTER (is_new) AS new_records
    FROM (SELECT *, batch_date = min(batch_date) OVER (PARTITION BY record) AS is_new
        FROM (SELECT batch_date, struct_pack(*COLUMNS(* EXCLUDE (row_id, batch_date))) AS record FROM {table}))
    GROUP BY batch_date"""
    for table in (
        "social_survey",
        "meter_inventory",
        "crime_incidents",
        "traffic_crashes",
    )
)

METER_COLUMN_PROFILE = f"""
WITH texts AS (
    SELECT batch_date, COLUMNS(* EXCLUDE (row_id, batch_date))::VARCHAR
    FROM (SELECT * REPLACE (latitude + 0 AS latitude, longitude + 0 AS longitude) FROM meter_inventory))
SELECT batch_date, column_name, count(*) AS record_count,
    count(*) FILTER (value IS NULL OR value IN {NULL_MARKERS}) AS missing_values,
    count(DISTINCT value) FILTER (value NOT IN {NULL_MARKERS}) AS distinct_values,
    missing_values / record_count AS missing_share, missing_share > 0.5 AS mostly_blank
FROM texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (batch_date))))
GROUP BY batch_date, column_name"""
