"""DuckDB reference SQL that defines the expected results of the collision queries."""

from tidystar.jobs.crime.sql import INCIDENT_TIME, INCIDENTS
from tidystar.jobs.sql import as_integer, as_point, as_time, is_decimal

TRAFFIC_WIDTHS = {
    50: "time_cat collision_severity beat_number direction supervisor_district police_district officer_id vz_pcf_code",
    100: """type_of_collision geocode_source reporting_district weather_1 weather_2 road_surface road_cond_1
        road_cond_2 lighting control_device party1_type party1_dir_of_travel party1_move_pre_acc party2_type
        party2_dir_of_travel party2_move_pre_acc mviv ped_action vz_pcf_group""",
    255: "geocode_location primary_rd secondary_rd analysis_neighborhood vz_pcf_description vz_pcf_link",
}

_DETAIL_COLUMNS = {
    "location": """tb_latitude, tb_longitude, geocode_source, geocode_location, reporting_district, beat_number,
        primary_rd, secondary_rd, offset_distance, direction, analysis_neighborhood, supervisor_district,
        police_district""",
    "weather": "weather_1, weather_2",
    "road_condition": "road_surface, road_cond_1, road_cond_2, lighting, control_device",
    "injury_details": "number_killed, number_injured",
    "metadata": "data_as_of, data_updated_at, data_loaded_at",
}
_PARTY_COLUMNS = """party_at_fault, party1_type, party1_dir_of_travel, party1_move_pre_acc, party2_type, party2_dir_of_travel,
    party2_move_pre_acc, mviv, ped_action"""
_VIOLATION_COLUMNS = (
    "officer_id, vz_pcf_code, vz_pcf_group, vz_pcf_description, vz_pcf_link"
)


def _any_not_null(columns: str) -> str:
    return (
        "("
        + " OR ".join(f"{name.strip()} IS NOT NULL" for name in columns.split(","))
        + ")"
    )


COLLISION_TIME = as_time("collision_datetime")

CASUALTY_AGGREGATES = """count(*) AS collisions, sum(if(number_killed > 0, number_killed, 0))::BIGINT AS killed,
    sum(if(number_injured > 0, number_injured, 0))::BIGINT AS injured"""

_CONVERTED_COLUMNS = f"""{COLLISION_TIME} AS collision_datetime,
    CASE WHEN lower(trim(at_intersection, ' ')) IN ('1', 'true') THEN true
        WHEN lower(trim(at_intersection, ' ')) IN ('0', 'false') THEN false END AS at_intersection,
    CASE WHEN {is_decimal('offset_distance')} AND isfinite(TRY_CAST(offset_distance AS DOUBLE))
        THEN TRY_CAST(offset_distance AS DOUBLE) END AS offset_distance,
    {as_integer('party_at_fault')} AS party_at_fault"""

CASE_CTES = f"""
current_rows AS (
    FROM traffic_crashes WHERE case_id IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY case_id ORDER BY data_updated_at DESC NULLS LAST) = 1),
leads AS (FROM current_rows QUALIFY row_id = max(row_id) OVER (PARTITION BY case_id)),
parties AS (SELECT DISTINCT case_id, {_PARTY_COLUMNS} FROM current_rows WHERE {_any_not_null(_PARTY_COLUMNS)}),
violations AS (SELECT DISTINCT case_id, {_VIOLATION_COLUMNS} FROM current_rows WHERE {_any_not_null(_VIOLATION_COLUMNS)}),
located AS (
    FROM leads WHERE abs(tb_latitude) <= 90 AND abs(tb_longitude) <= 180 AND (tb_latitude != 0 OR tb_longitude != 0))"""

CONFORM_CRASH_TYPES = f"""
SELECT c.*, nullif(concat_ws(',',
    CASE WHEN c.at_intersection IS NULL AND t.at_intersection IS NOT NULL THEN 'at_intersection' END,
    CASE WHEN c.collision_datetime IS NULL AND t.collision_datetime IS NOT NULL THEN 'collision_datetime' END,
    CASE WHEN c.offset_distance IS NULL AND t.offset_distance IS NOT NULL THEN 'offset_distance' END,
    CASE WHEN c.party_at_fault IS NULL AND t.party_at_fault IS NOT NULL THEN 'party_at_fault' END), '')
    AS failed_columns
FROM (SELECT row_id, {_CONVERTED_COLUMNS} FROM traffic_crashes) c JOIN traffic_crashes t USING (row_id)"""

TRAFFIC_MODEL_LOAD = f"""
WITH {CASE_CTES},
ids AS (
    SELECT case_id, row_number() OVER (ORDER BY min(row_id)) AS collision_id
    FROM traffic_crashes WHERE case_id IS NOT NULL GROUP BY case_id),
typed AS (
    SELECT * REPLACE ({_CONVERTED_COLUMNS}), {' + '.join(f'{_any_not_null(c)}::BIGINT' for c in _DETAIL_COLUMNS.values())} AS detail_rows
    FROM leads)
SELECT case_id, collision_id, collision_datetime, collision_datetime::DATE AS collision_date,
    strftime(collision_datetime, '%H:%M:%S') AS collision_time, year(collision_datetime)::INT AS accident_year,
    dayname(collision_datetime) AS day_of_week, time_cat, collision_severity, type_of_collision, at_intersection,
    {as_point('tb_latitude', 'tb_longitude')} AS point_wkt,
    (SELECT count(*) FROM parties WHERE parties.case_id = typed.case_id) AS party_rows,
    (SELECT count(*) FROM violations WHERE violations.case_id = typed.case_id) AS violation_rows, detail_rows
FROM typed JOIN ids USING (case_id)"""

TRAFFIC_CASCADE_DELETE = f"""
WITH {CASE_CTES}, old AS (SELECT case_id FROM leads WHERE {COLLISION_TIME} < '2023-01-01')
""" + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS rows_before,
        count(*) FILTER (case_id IN (FROM old)) AS rows_deleted,
        count(*) FILTER (case_id NOT IN (FROM old)) AS rows_after FROM {source_sql}"""
    for table, source_sql in (
        ("collision", "leads"),
        ("involved_parties", "parties"),
        ("violations", "violations"),
        *(
            (table, f"leads WHERE {_any_not_null(columns)}")
            for table, columns in _DETAIL_COLUMNS.items()
        ),
    )
)

TRAFFIC_REVISION_MERGE = f"""
WITH {CASE_CTES},
ids AS (
    SELECT case_id, row_number() OVER (ORDER BY min((batch_date, row_id))) AS collision_id,
        max(data_updated_at) AS data_updated_at
    FROM traffic_crashes WHERE case_id IS NOT NULL GROUP BY case_id)
SELECT collision_id, case_id, data_updated_at, {_PARTY_COLUMNS} FROM parties JOIN ids USING (case_id)"""

TRAFFIC_MODEL_FLATTEN = f"""
WITH {CASE_CTES}
SELECT * REPLACE ({_CONVERTED_COLUMNS}) FROM (
    SELECT case_id, collision_datetime, time_cat, collision_severity, type_of_collision, at_intersection,
        {_DETAIL_COLUMNS['location']}, {_DETAIL_COLUMNS['weather']}, {_DETAIL_COLUMNS['road_condition']}, {_PARTY_COLUMNS}, {_VIOLATION_COLUMNS},
        {_DETAIL_COLUMNS['injury_details']}, {_DETAIL_COLUMNS['metadata']}
    FROM (SELECT * EXCLUDE ({_PARTY_COLUMNS}, {_VIOLATION_COLUMNS}) FROM leads)
    LEFT JOIN parties USING (case_id) LEFT JOIN violations USING (case_id))"""

CRASH_CASUALTIES_BY_CONDITIONS = f"""
WITH {CASE_CTES}
SELECT weather_1, road_surface, lighting, {CASUALTY_AGGREGATES},
    count(*) FILTER (collision_severity IN ('Severe', 'Fatal')) / nullif(count(collision_severity), 0) AS severe_share
FROM leads GROUP BY ALL"""

CRASH_VIOLATION_RANKING = f"""
WITH {CASE_CTES},
totals AS (
    SELECT year({COLLISION_TIME})::INT AS accident_year, cited.vz_pcf_group, {CASUALTY_AGGREGATES}
    FROM leads JOIN (SELECT DISTINCT case_id, vz_pcf_group FROM violations) cited USING (case_id)
    WHERE accident_year IS NOT NULL AND cited.vz_pcf_group IS NOT NULL GROUP BY ALL)
SELECT *, rank() OVER (PARTITION BY accident_year ORDER BY collisions DESC)::INT AS group_rank FROM totals"""

DISTRICT_WEEKDAY_HOUR_PROFILE = f"""
WITH {CASE_CTES}, {INCIDENTS},
events AS (
    SELECT pd_district AS district, {INCIDENT_TIME} AS happened, 'crime' AS kind FROM incidents
    UNION ALL SELECT police_district, {COLLISION_TIME}, 'crash' FROM leads)
SELECT district, dayname(happened) AS day_of_week, hour(happened)::INT AS hour_of_day,
    count(*) FILTER (kind = 'crime') AS incidents, count(*) FILTER (kind = 'crash') AS collisions
FROM events WHERE district IS NOT NULL AND happened IS NOT NULL GROUP BY ALL"""

CRASH_NEAREST_METER = f"""
WITH {CASE_CTES},
meters AS (
    FROM meter_inventory WHERE objectid IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY objectid)
        AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude != 0 OR longitude != 0)),
pairs AS (
    SELECT case_id, objectid, 2 * 6371000 * asin(least(1, sqrt(sin(radians(latitude - tb_latitude) / 2) ** 2
        + cos(radians(latitude)) * cos(radians(tb_latitude)) * sin(radians(longitude - tb_longitude) / 2) ** 2))) AS d
    FROM located JOIN meters ON latitude BETWEEN tb_latitude - 0.001 AND tb_latitude + 0.001),
best AS (FROM pairs WHERE d <= 100 QUALIFY d <= min(d) OVER (PARTITION BY case_id) + 0.001)
SELECT case_id, min(objectid) AS objectid, min(d) AS distance_m
FROM located LEFT JOIN best USING (case_id) GROUP BY case_id"""

CRASH_HOTSPOTS = f"""
WITH RECURSIVE {CASE_CTES},
cells AS MATERIALIZED (
    SELECT floor(tb_latitude * 1000)::BIGINT AS cell_y, floor(tb_longitude * 1000)::BIGINT AS cell_x,
        count(*) AS collisions
    FROM located GROUP BY ALL HAVING count(*) >= 2),
reached(cell_y, cell_x, from_y, from_x) AS (
    SELECT cell_y, cell_x, cell_y, cell_x FROM cells
    UNION SELECT c.cell_y, c.cell_x, from_y, from_x
    FROM reached r, range(-1, 2) AS down(dy), range(-1, 2) AS across(dx), cells c
    WHERE c.cell_y = r.cell_y + dy AND c.cell_x = r.cell_x + dx AND [from_y, from_x] < [c.cell_y, c.cell_x]),
labelled AS (
    SELECT cell_y, cell_x, collisions, min(from_y) AS hotspot_y, first(from_x ORDER BY from_y, from_x) AS hotspot_x
    FROM cells JOIN reached USING (cell_y, cell_x) GROUP BY ALL)
SELECT *, count(*) OVER spot AS hotspot_cells, (sum(collisions) OVER spot)::BIGINT AS hotspot_collisions
FROM labelled WINDOW spot AS (PARTITION BY hotspot_y, hotspot_x)"""
