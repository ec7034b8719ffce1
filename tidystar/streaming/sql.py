"""DuckDB reference SQL for the final results of the streaming queries."""

from tidystar.jobs.inbox.sql import PARSED_FILES
from tidystar.jobs.parking.sql import PARKING_CLEAN
from tidystar.jobs.social.sql import RULE_RESULTS_CTE
from tidystar.jobs.sql import normalize_name
from tidystar.jobs.traffic.sql import CASE_CTES, CASUALTY_AGGREGATES, COLLISION_TIME

STREAM_INBOX_AUDIT = f"""
WITH {PARSED_FILES}
SELECT {normalize_name('category_name')} AS category_key, arrived_at::DATE AS arrival_date, count(*) AS deliveries,
    count(*) FILTER (NOT readable) AS failed_deliveries, sum(input_file_size)::BIGINT AS bytes_received,
    sum(if(readable, data_records, 0))::BIGINT AS records_read
FROM files GROUP BY ALL"""

STREAM_PARKING_CLEAN = PARKING_CLEAN

STREAM_SURVEY_QUARANTINE = f"""
WITH {RULE_RESULTS_CTE}
SELECT batch_date, column_name, count(*) AS rows_checked, count(*) FILTER (broken) AS rows_broken,
    rows_broken / rows_checked AS error_rate,
    (SELECT count(DISTINCT row_id) FROM verdicts b WHERE b.batch_date = v.batch_date AND b.broken) AS rows_quarantined
FROM verdicts v GROUP BY batch_date, column_name"""

STREAM_CRIME_DEDUP = (
    "SELECT DISTINCT * EXCLUDE (row_id, batch_date) FROM crime_incidents"
)

STREAM_CRASH_DAILY_TOTALS = f"""
WITH {CASE_CTES}
SELECT ({COLLISION_TIME})::DATE AS collision_date, police_district, {CASUALTY_AGGREGATES} FROM leads GROUP BY ALL"""

STREAM_RETRY_SESSIONS = """
WITH gaps AS (
    SELECT *, process_start_time > lag(process_start_time) OVER (
        PARTITION BY file_name ORDER BY process_start_time, processing_file_id) + INTERVAL 30 MINUTE AS is_gap
    FROM audit_runs JOIN audit_files USING (file_id)),
runs AS (
    SELECT *, count(*) FILTER (is_gap) OVER (PARTITION BY file_name ORDER BY process_start_time) AS episode FROM gaps)
SELECT file_name, min(process_start_time) AS first_start, max(process_start_time) AS last_start,
    count(*) AS attempts, count(*) FILTER (count_of_processed_records = 0) AS empty_runs,
    last(count_of_processed_records > 0 ORDER BY process_start_time, processing_file_id) AS ended_well
FROM runs GROUP BY file_name, episode"""

STREAM_RUN_ERROR_RATES = """
SELECT date_trunc('hour', process_start_time) AS hour_start, count(*) AS run_count, count(errors) AS runs_with_errors,
    sum(initial_count_of_records)::BIGINT AS records_read, coalesce(sum(errors), 0)::BIGINT AS error_records,
    CASE WHEN records_read > 0 THEN error_records / records_read END AS error_rate
FROM audit_runs
LEFT JOIN (SELECT processing_file_id, count(*) AS errors FROM audit_record_errors GROUP BY ALL)
    USING (processing_file_id)
GROUP BY hour_start"""
