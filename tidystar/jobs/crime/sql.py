"""DuckDB reference SQL for the expected results of the crime queries."""

from tidystar.jobs.sql import (
    as_point,
    as_time,
    nullify_markers,
    normalize_name,
    too_wide,
)

CRIME_WIDTHS = {
    50: "incident_num incident_code",
    100: "category resolution pd_district",
    255: "description address",
}

INCIDENTS = f"""incidents AS (
    FROM crime_incidents WHERE incident_num IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY {normalize_name('incident_num')}))"""

INCIDENT_TIME = as_time("incident_date || '@' || incident_time", "%m/%d/%Y@%H:%M")

_MONTH = f"date_trunc('month', {as_time('incident_date', '%m/%d/%Y')})::DATE"

_LOCATION = "address, pd_district, latitude, longitude"

CUSTOM_TRANSFORM_RUN = f"SELECT * FROM {nullify_markers('crime_incidents')}"

CRIME_MODEL_LOAD = f"""
WITH kept AS (
    FROM crime_incidents WHERE NOT {too_wide(CRIME_WIDTHS)}
    QUALIFY row_id = min(row_id) OVER (PARTITION BY {normalize_name('incident_num')}))
SELECT row_number() OVER (ORDER BY row_id) AS incident_id, incident_num, incident_code, category, description,
    {INCIDENT_TIME} AS incident_datetime, dayname(incident_datetime) AS day_of_week, resolution,
    dense_rank() OVER (ORDER BY first_row) AS location_id, {_LOCATION},
    {as_point('latitude', 'longitude')} AS location_wkt
FROM (SELECT *, min(row_id) OVER (PARTITION BY {_LOCATION}) AS first_row FROM kept)"""

CRIME_INCREMENTAL_MERGE = f"""
WITH arrived AS (
    SELECT *, row_number() OVER (ORDER BY batch_date, row_id) AS n FROM crime_incidents WHERE incident_num IS NOT NULL),
located AS (
    SELECT *, dense_rank() OVER (ORDER BY first_n) AS location_id
    FROM (SELECT *, min(n) OVER (PARTITION BY {_LOCATION}) AS first_n FROM arrived))
SELECT row_number() OVER (ORDER BY min(n)) AS incident_id, first(incident_num ORDER BY n) AS incident_num,
    last(category ORDER BY n) AS category, last(description ORDER BY n) AS description,
    last(resolution ORDER BY n) AS resolution, last(location_id ORDER BY n) AS location_id, count(*) AS row_count,
    max(batch_date) AS last_batch
FROM located GROUP BY {normalize_name('located.incident_num')}"""

CRIME_DISTRICT_MONTH_REPORT = f"""
WITH {INCIDENTS},
months AS (
    SELECT pd_district, category, {_MONTH} AS month_start,
        count(*) AS incidents, count(*) FILTER (resolution != 'OPEN') AS settled,
        count(DISTINCT (address, latitude, longitude)) AS locations
    FROM incidents WHERE month_start IS NOT NULL GROUP BY ALL)
SELECT m.*, m.incidents - coalesce(p.incidents, 0) AS month_change
FROM months m LEFT JOIN months p ON m.pd_district IS NOT DISTINCT FROM p.pd_district
    AND m.category IS NOT DISTINCT FROM p.category AND m.month_start = p.month_start + INTERVAL 1 MONTH"""

CRIME_TOP_LOCATIONS = f"""
WITH {INCIDENTS},
locations AS (
    SELECT {_LOCATION}, count(*) AS incidents, min(row_id) AS first_row,
        first(category ORDER BY n DESC, category) AS top_category
    FROM (SELECT *, count(category) OVER (PARTITION BY {_LOCATION}, category) AS n FROM incidents)
    WHERE pd_district IS NOT NULL AND address IS NOT NULL GROUP BY ALL)
SELECT pd_district,
    row_number() OVER (PARTITION BY pd_district ORDER BY incidents DESC, first_row)::INT AS location_rank,
    address, latitude, longitude, incidents,
    incidents / sum(incidents) OVER (PARTITION BY pd_district) AS district_share, top_category
FROM locations QUALIFY location_rank <= 10"""

CRIME_REPORTING_DELAY = f"""
WITH first_reports AS (
    SELECT batch_date, {_MONTH} AS month_start FROM crime_incidents WHERE incident_num IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {normalize_name('incident_num')} ORDER BY batch_date, row_id) = 1),
delays AS (
    SELECT month_start, date_diff('month', month_start, batch_date)::INT AS months_late, count(*) AS incidents
    FROM first_reports WHERE month_start IS NOT NULL GROUP BY month_start, months_late)
SELECT *, sum(incidents) OVER (PARTITION BY month_start ORDER BY months_late)
    / sum(incidents) OVER (PARTITION BY month_start) AS share_known
FROM delays"""
