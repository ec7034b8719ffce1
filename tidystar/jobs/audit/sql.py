"""DuckDB reference SQL defining the expected results of the audit queries."""

from tidystar.jobs.sql import normalize_name

_RESOLVED_CATEGORIES = f"""
new_names AS (
    SELECT arg_min(category_name, delivery_id) AS name, min(delivery_id) AS first_delivery
    FROM inbox_files
    WHERE {normalize_name('category_name')} NOT IN (SELECT {normalize_name('file_category_name')} FROM audit_categories)
    GROUP BY {normalize_name('category_name')}),
categories AS (
    SELECT file_category_id, file_category_name, false AS is_new FROM audit_categories
    UNION ALL
    SELECT (SELECT coalesce(max(file_category_id), 0) FROM audit_categories)
        + row_number() OVER (ORDER BY first_delivery), name, true
    FROM new_names),
resolved AS (
    SELECT *, (SELECT min(file_category_id) FROM categories
        WHERE {normalize_name('file_category_name')} = {normalize_name('category_name')}) AS category_id
    FROM inbox_files)"""

_SECONDS = "(epoch_us(process_end_time) - epoch_us(process_start_time)) / 1e6"

CATEGORY_LOOKUP = f"""
SELECT DISTINCT category_name, file_category_id, file_category_name
FROM inbox_files JOIN audit_categories ON {normalize_name('category_name')} = {normalize_name('file_category_name')}"""

CATEGORY_GET_OR_CREATE = f"""
WITH {_RESOLVED_CATEGORIES}
SELECT *, (SELECT count(*) FROM resolved WHERE category_id = file_category_id) AS deliveries FROM categories"""

REGISTER_FILES = f"""
WITH {_RESOLVED_CATEGORIES}
SELECT delivery_id,
    (SELECT coalesce(max(file_id), 0) FROM audit_files) + row_number() OVER (ORDER BY delivery_id) AS file_id,
    category_id AS file_category_id, file_path AS file_name, coalesce(strlen(csv_text), 0) AS input_file_size,
    (SELECT count(*) FROM audit_files f WHERE f.file_name = file_path) AS stored_registrations
FROM resolved"""

CATEGORY_DUPLICATE_MERGE = f"""
WITH survivors AS (
    SELECT file_category_id, first(file_category_id) OVER same AS id, first(file_category_name) OVER same AS name
    FROM audit_categories
    WINDOW same AS (PARTITION BY {normalize_name('file_category_name')} ORDER BY file_category_id))
SELECT file_id, file_name, coalesce(id, f.file_category_id) AS file_category_id, name AS file_category_name,
    coalesce(id != f.file_category_id, false) AS moved
FROM audit_files f LEFT JOIN survivors USING (file_category_id)"""

AUDIT_STORE_APPEND = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT {key}) AS distinct_ids,
        coalesce(max({key}), 0) AS latest_id FROM {table}"""
    for table, key in (
        ("audit_categories", "file_category_id"),
        ("audit_files", "file_id"),
        ("audit_runs", "processing_file_id"),
        ("audit_record_errors", "record_id"),
        ("audit_column_errors", "record_id"),
        ("audit_messages", "error_id"),
    )
)

AUDIT_RETENTION_PURGE = """
WITH old_runs AS (FROM audit_runs WHERE process_start_time < '2023-01-01'),
old_records AS (FROM audit_record_errors SEMI JOIN old_runs USING (processing_file_id)),
verdicts AS (
    SELECT 'audit_runs' AS table_name, process_start_time < '2023-01-01' AS goes FROM audit_runs
    UNION ALL SELECT 'audit_record_errors', record_id IN (SELECT record_id FROM old_records) FROM audit_record_errors
    UNION ALL SELECT 'audit_column_errors', record_id IN (SELECT record_id FROM old_records) FROM audit_column_errors
    UNION ALL SELECT 'audit_files', file_id IN (SELECT file_id FROM old_runs)
        AND file_id NOT IN (SELECT file_id FROM audit_runs WHERE process_start_time >= '2023-01-01')
    FROM audit_files)
SELECT table_name, count(goes) AS rows_before, count(*) FILTER (goes) AS rows_deleted,
    count(*) FILTER (NOT goes) AS rows_after
FROM unnest(['audit_files', 'audit_runs', 'audit_record_errors', 'audit_column_errors']) AS listed(table_name)
LEFT JOIN verdicts USING (table_name)
GROUP BY table_name"""

RUN_ERROR_COUNTS = """
SELECT processing_file_id, count(DISTINCT record_id) AS count_of_error_records,
    count(DISTINCT error_id) AS count_of_distinct_errors,
    CASE WHEN initial_count_of_records > 0 THEN count(DISTINCT record_id) / initial_count_of_records END AS error_rate
FROM audit_runs
LEFT JOIN audit_record_errors USING (processing_file_id)
LEFT JOIN audit_column_errors USING (record_id)
GROUP BY processing_file_id, initial_count_of_records"""

ERROR_LINEAGE = """
SELECT DISTINCT record_id, error_id, column_name, error_code, error_message, processing_file_id, process_start_time,
    file_name, file_category_name
FROM audit_column_errors
JOIN audit_record_errors USING (record_id)
JOIN audit_runs USING (processing_file_id)
LEFT JOIN audit_messages USING (error_id)
LEFT JOIN audit_files USING (file_id)
LEFT JOIN audit_categories USING (file_category_id)"""

FREQUENT_BAD_VALUES = """
WITH members AS (
    SELECT column_name, error_code,
        json_extract(CASE WHEN json_valid(record_text) THEN record_text END, '/' || column_name) AS member
    FROM (SELECT DISTINCT record_id, column_name, error_code FROM audit_column_errors)
    JOIN audit_record_errors USING (record_id)),
counts AS (
    SELECT column_name, error_code, member ->> '$' AS bad_value, count(*) AS record_count
    FROM members WHERE json_type(member) = 'VARCHAR' GROUP BY ALL)
SELECT column_name, error_code,
    row_number() OVER (PARTITION BY column_name, error_code ORDER BY record_count DESC, bad_value)::INT AS value_rank,
    bad_value, record_count
FROM counts QUALIFY value_rank <= 3"""

FILES_TO_RETRY = """
WITH attempts AS (
    SELECT file_name, file_id, count(processing_file_id) AS runs, max(initial_count_of_records) AS most_read,
        coalesce(max(count_of_processed_records), 0) > 0 AS good
    FROM audit_files LEFT JOIN audit_runs USING (file_id) GROUP BY ALL),
judged AS (SELECT *, max(file_id) FILTER (good) OVER (PARTITION BY file_name) AS last_good_file_id FROM attempts)
SELECT file_name, file_id,
    CASE WHEN runs = 0 THEN 'no_run' WHEN most_read > 0 THEN 'nothing_written' ELSE 'nothing_read' END AS reason,
    last_good_file_id,
    count(*) FILTER (coalesce(file_id > last_good_file_id, true)) OVER (PARTITION BY file_name) AS failed_attempts
FROM judged QUALIFY file_id = max(file_id) OVER (PARTITION BY file_name) AND NOT good"""

AUDIT_UNPAIRED_FILES = """
SELECT file_id, file_name, file_category_id, if(count(processing_file_id) = 0, 'no_run', 'several_runs') AS problem,
    count(processing_file_id) AS run_count, min(processing_file_id) AS first_run_id,
    max(processing_file_id) AS last_run_id
FROM audit_files LEFT JOIN audit_runs USING (file_id)
GROUP BY file_id, file_name, file_category_id HAVING run_count != 1"""

AUDIT_DAILY_REPORT = f"""
SELECT file_category_id, process_start_time::DATE AS run_date, file_category_name, count(*) AS run_count,
    count(*) FILTER (count_of_processed_records = 0) AS empty_runs,
    sum(initial_count_of_records)::BIGINT AS records_read, sum(count_of_processed_records)::BIGINT AS records_written,
    sum(CASE WHEN input_file_size SIMILAR TO '[0-9]{{1,15}}' THEN input_file_size::BIGINT ELSE 0 END)::BIGINT
        AS bytes_read,
    median(seconds) FILTER (seconds >= 0) AS median_seconds, max(seconds) FILTER (seconds >= 0) AS max_seconds
FROM (SELECT *, {_SECONDS} AS seconds FROM audit_runs)
LEFT JOIN audit_files USING (file_id)
LEFT JOIN audit_categories USING (file_category_id)
GROUP BY ALL"""

AUDIT_OVERLAPPING_RUNS = """
WITH runs AS (FROM audit_runs LEFT JOIN audit_files USING (file_id) WHERE process_end_time > process_start_time)
SELECT a.processing_file_id, a.file_name, count(*) AS overlapping_runs,
    count(*) FILTER (a.file_name = b.file_name) AS same_path_runs
FROM runs a JOIN runs b ON a.process_start_time < b.process_end_time AND b.process_start_time < a.process_end_time
WHERE a.processing_file_id != b.processing_file_id
GROUP BY ALL"""

AUDIT_VOLUME_ANOMALIES = """
SELECT processing_file_id, file_name, initial_count_of_records,
    median(initial_count_of_records) OVER earlier AS baseline,
    CASE WHEN initial_count_of_records < baseline / 2 THEN 'drop'
        WHEN initial_count_of_records > baseline * 2 THEN 'spike' END AS anomaly
FROM audit_runs JOIN audit_files USING (file_id)
WHERE initial_count_of_records > 0
WINDOW earlier AS (
    PARTITION BY file_name ORDER BY process_start_time, processing_file_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier >= 3 AND anomaly IS NOT NULL"""

RUN_DURATION_MODEL = f"""
WITH samples AS (
    SELECT processing_file_id, file_category_id, {_SECONDS} AS run_seconds, ln(initial_count_of_records) AS x,
        ln(run_seconds) AS y
    FROM audit_runs JOIN audit_files USING (file_id)
    WHERE initial_count_of_records > 0 AND count_of_processed_records > 0 AND process_end_time > process_start_time),
lines AS (
    SELECT file_category_id, if(count(DISTINCT x) > 1, regr_slope(y, x), 0) AS slope,
        if(count(DISTINCT x) > 1, regr_intercept(y, x), avg(y)) AS intercept
    FROM samples GROUP BY ALL)
SELECT processing_file_id, file_category_id, run_seconds, exp(intercept + slope * x) AS expected_seconds,
    run_seconds / expected_seconds AS slowdown
FROM samples JOIN lines USING (file_category_id)"""
