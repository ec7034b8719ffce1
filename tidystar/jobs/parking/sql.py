"""DuckDB reference SQL for the parking queries."""

from tidystar.jobs.sql import NULL_MARKERS, as_integer, nullify_markers, too_wide

METER_WIDTHS = {
    1: "active_meter_flag",
    10: "meter_type sensor_flag",
    50: """on_offstreet_type reason_code smart_meter_flag cap_color pco_beat old_rate_area parity_digit_position
        orientation legislation_dt work_order collection_route collection_subroute pmr_route ms_pay_station_id
        nfc_key spt_code supervisor_district""",
    255: """street_name post_id meter_vendor meter_model legislation_ref collection_route_desc
        collection_subroute_desc shape analysis_neighborhood jurisdiction""",
}

# Labels for the status and street type codes.
STATUS_LABELS = """WHEN 'M' THEN 'Active' WHEN 'T' THEN 'Temporarily Inactive'
    WHEN 'P' THEN 'pay-by-license plate Pay-station' WHEN 'L' THEN 'Legislated for future meter install'
    WHEN 'U' THEN 'Unmetered'"""
_STREET_TYPE = (
    "CASE on_offstreet_type WHEN 'ON' THEN 'ON_STREET' WHEN 'OFF' THEN 'OFF_STREET' END"
)

_EXTRACTS_CTE = """extracts AS (
    FROM meter_inventory WHERE objectid IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY batch_date, objectid))"""

PARKING_CLEAN = f"""
SELECT * EXCLUDE (sensor_flag, osp_id, smart_meter_flag, pco_beat, old_rate_area, parity_digit_position, orientation,
        legislation_ref, legislation_dt, meter_comments, nfc_key, spt_code, data_as_of, data_loaded_at),
    {_STREET_TYPE} AS on_offstreet_type_desc,
    CASE active_meter_flag {STATUS_LABELS} END AS active_meter_flag_desc
FROM {nullify_markers('meter_inventory')}"""

PARKING_MODEL_LOAD = f"""
WITH meters AS (
    SELECT * EXCLUDE (row_id, batch_date) REPLACE ({as_integer('street_num')} AS street_num)
    FROM meter_inventory m
    WHERE objectid IS NOT NULL AND street_name IS NOT NULL AND NOT {too_wide(METER_WIDTHS)}
        AND (m.street_num IS NULL OR {as_integer('m.street_num')} IS NOT NULL)
    QUALIFY row_id = max(row_id) OVER (PARTITION BY objectid)),
deciding AS (FROM meters QUALIFY objectid = min(objectid) OVER (PARTITION BY street_id))
SELECT m.*, s.street_name AS dim_street_name, s.street_seg_ctrln_id AS dim_street_seg_ctrln_id,
    s.orientation AS dim_orientation
FROM meters m LEFT JOIN deciding s ON m.street_id = s.street_id"""

METER_EXTRACT_UPSERT = """
SELECT * EXCLUDE (row_id, batch_date), row_id, min(batch_date) OVER meter AS first_batch,
    max(batch_date) OVER meter AS last_batch, last_batch < (SELECT max(batch_date) FROM meter_inventory) AS retired
FROM meter_inventory WHERE objectid IS NOT NULL
WINDOW meter AS (PARTITION BY objectid)
QUALIFY row_number() OVER (PARTITION BY objectid ORDER BY data_as_of DESC NULLS LAST, row_id DESC) = 1"""

METER_EXTRACT_CHANGES = f"""
WITH {_EXTRACTS_CTE},
following AS (SELECT batch_date, lead(batch_date) OVER (ORDER BY batch_date) AS next_date
    FROM (SELECT DISTINCT batch_date FROM meter_inventory)),
texts AS (
    SELECT batch_date, objectid,
        COLUMNS(* EXCLUDE (row_id, batch_date, objectid, data_as_of, data_loaded_at))::VARCHAR
    FROM (SELECT * REPLACE (latitude + 0 AS latitude, longitude + 0 AS longitude) FROM extracts)),
cells AS (FROM texts UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (batch_date, objectid))))),
earlier AS (SELECT next_date AS batch_date, objectid, name, value
    FROM cells JOIN following USING (batch_date) WHERE next_date IS NOT NULL)
SELECT batch_date, objectid,
    CASE WHEN count(e.name) = 0 THEN 'added' WHEN count(c.name) = 0 THEN 'removed' ELSE 'changed' END AS change_type,
    string_agg(c.name, ',' ORDER BY c.name) FILTER (c.name = e.name AND c.value IS DISTINCT FROM e.value)
        AS changed_columns
FROM cells c FULL JOIN earlier e USING (batch_date, objectid, name)
GROUP BY batch_date, objectid HAVING change_type != 'changed' OR changed_columns IS NOT NULL"""

METER_STATUS_HISTORY = """
WITH observations AS (
    FROM meter_inventory WHERE objectid IS NOT NULL AND data_as_of IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY objectid, data_as_of)),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY objectid ORDER BY data_as_of)
        - row_number() OVER (PARTITION BY objectid, active_meter_flag ORDER BY data_as_of) AS island
    FROM observations)
SELECT objectid, min(data_as_of) AS valid_from,
    lead(min(data_as_of)) OVER (PARTITION BY objectid ORDER BY min(data_as_of)) AS valid_to,
    active_meter_flag, count(*) AS observations
FROM islands GROUP BY objectid, active_meter_flag, island"""

STREET_ATTRIBUTE_CONFLICTS = """
WITH stated AS (
    SELECT street_id, street_name, street_seg_ctrln_id::VARCHAR AS street_seg_ctrln_id, orientation
    FROM meter_inventory WHERE street_id IS NOT NULL),
counts AS (
    SELECT street_id, column_name, value, count(*) AS n
    FROM stated UNPIVOT (value FOR column_name IN (street_name, street_seg_ctrln_id, orientation)) GROUP BY ALL)
SELECT street_id, column_name, count(*) AS distinct_values, first(value ORDER BY n DESC, value) AS top_value,
    max(n) AS top_rows, (sum(n) - max(n))::BIGINT AS other_rows
FROM counts GROUP BY street_id, column_name HAVING count(*) > 1"""

STREET_UPSERT = """
WITH winners AS (
    SELECT street_id, street_name, street_seg_ctrln_id, orientation FROM meter_inventory
    WHERE street_id IS NOT NULL AND street_name IS NOT NULL AND objectid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY street_id ORDER BY batch_date DESC, objectid, row_id DESC) = 1),
changed AS (FROM winners EXCEPT FROM streets)
SELECT *, if(street_id IN (SELECT street_id FROM streets), 'updated', 'inserted') AS merge_action FROM changed
UNION ALL SELECT *, 'unchanged' FROM streets ANTI JOIN changed USING (street_id)"""

STREET_RESTRICTED_DELETE = """
SELECT street_id, s.street_name, count(row_id) AS blocking_rows, count(DISTINCT objectid) AS blocking_meters,
    if(count(row_id) = 0, 'deleted', 'refused') AS outcome
FROM streets s LEFT JOIN meter_inventory USING (street_id) GROUP BY street_id, s.street_name"""

METER_STATUS_BY_DISTRICT = f"""
WITH {_EXTRACTS_CTE}
SELECT batch_date, pm_district_id, {_STREET_TYPE} AS on_offstreet_type_desc, count(*) AS meters,
    count(*) FILTER (active_meter_flag = 'M') AS active,
    count(*) FILTER (active_meter_flag = 'T') AS temporarily_inactive,
    count(*) FILTER (active_meter_flag = 'P') AS pay_by_plate,
    count(*) FILTER (active_meter_flag = 'L') AS legislated,
    count(*) FILTER (active_meter_flag = 'U') AS unmetered,
    count(*) FILTER (coalesce(active_meter_flag, '') NOT IN ('M', 'T', 'P', 'L', 'U')) AS unknown_status,
    count(DISTINCT street_id) AS street_count
FROM extracts GROUP BY ALL"""

METER_IDENTITY_GROUPS = f"""
WITH RECURSIVE uses AS (
    SELECT objectid, 'post ' || post_id AS place FROM meter_inventory WHERE post_id NOT IN {NULL_MARKERS}
    UNION SELECT objectid, 'space ' || parking_space_id FROM meter_inventory WHERE parking_space_id IS NOT NULL),
stars AS (SELECT objectid AS a, min(objectid) OVER (PARTITION BY place) AS b FROM uses WHERE objectid IS NOT NULL),
links AS MATERIALIZED (SELECT a, b FROM stars UNION SELECT b, a FROM stars),
reached(objectid, origin) AS (
    SELECT objectid, objectid FROM meter_inventory
    WHERE objectid IS NOT NULL AND objectid NOT IN (SELECT a FROM stars WHERE b < a)
    UNION SELECT b, origin FROM reached JOIN links ON a = objectid WHERE origin < b)
SELECT objectid, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY objectid"""
