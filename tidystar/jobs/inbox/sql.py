"""DuckDB reference SQL for the inbox queries."""

from tidystar.jobs.parking.sql import STATUS_LABELS
from tidystar.jobs.sql import (
    NULL_MARKERS,
    as_integer,
    as_time,
    normalize_name,
    is_decimal,
)

# Tokenize each file into fields with their trailing delimiters, then group the tokens into records at line endings.
PARSED_FILES = rf"""
tokens AS (
    SELECT delivery_id, unnest(found) AS token, generate_subscripts(found, 1) AS token_no
    FROM (SELECT delivery_id, regexp_extract_all(regexp_replace(csv_text, '^\x{{FEFF}}', '') || E'\r\n',
        '(?:"(?:[^"]|"")*(?:"|$))?[^,\n]*(?:,|\n|$)') AS found FROM inbox_files)),
fields AS (
    SELECT delivery_id, token_no, regexp_replace(token, '(,|\r?\n)$', '') AS raw,
        regexp_full_match(token, '"([^"]|"")*') AS is_open,
        count(*) FILTER (token LIKE E'%\n') OVER (
            PARTITION BY delivery_id ORDER BY token_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line_no
    FROM tokens WHERE token != ''),
records AS MATERIALIZED (
    SELECT delivery_id, row_number() OVER (PARTITION BY delivery_id ORDER BY line_no) - 1 AS record_no,
        CASE WHEN NOT bool_or(is_open) THEN list(
            replace(regexp_extract(raw, '^"((?:[^"]|"")*)"', 1), '""', '"')
                || regexp_replace(raw, '^"(?:[^"]|"")*"', '') ORDER BY token_no) END AS texts
    FROM fields GROUP BY delivery_id, line_no HAVING count(*) > 1 OR trim(any_value(raw), ' ') != ''),
shapes AS (
    SELECT delivery_id, any_value(texts) FILTER (record_no = 0) AS header, count(*) - 1 AS data_records,
        count(texts) = count(*) AND max(len(texts)) <= len(header) AS fits
    FROM records GROUP BY delivery_id),
files AS MATERIALIZED (
    SELECT *, coalesce(fits, false) AS readable, coalesce(strlen(csv_text), 0) AS input_file_size
    FROM inbox_files LEFT JOIN shapes USING (delivery_id)),
columns AS (
    SELECT *, list_position(header, column_name) = column_no AS is_first
    FROM (SELECT delivery_id, header, data_records, unnest(header) AS column_name,
        generate_subscripts(header, 1)::INT AS column_no FROM files WHERE readable)),
cells AS (
    SELECT delivery_id, record_no, column_no, column_name, is_first,
        CASE WHEN texts[column_no] NOT IN {NULL_MARKERS} THEN texts[column_no] END AS cell_value
    FROM columns JOIN records USING (delivery_id) WHERE record_no > 0)"""

_CATEGORIZED = f"""{PARSED_FILES},
owners AS (
    SELECT delivery_id, min(file_category_id) AS file_category_id
    FROM files JOIN audit_categories ON {normalize_name('category_name')} = {normalize_name('file_category_name')}
    WHERE readable GROUP BY delivery_id),
schemas AS (
    SELECT file_category_id, TRY_CAST(TRY_CAST(schema_text AS JSON) AS MAP(VARCHAR, VARCHAR)) AS types
    FROM audit_categories
    WHERE len(list_filter(map_values(types), lambda t: t IN ('long', 'double', 'boolean', 'string')))
        = cardinality(types)),
declared AS (
    SELECT delivery_id, file_category_id, unnest(map_keys(types)) AS column_name,
        unnest(map_values(types)) AS declared_type
    FROM owners JOIN schemas USING (file_category_id))"""

_NARROWEST_TYPE = f"""CASE
    WHEN count(cell_value) = 0 THEN 'string'
    WHEN count(cell_value) = count({as_integer('cell_value', 'BIGINT')}) FILTER (cell_value NOT LIKE '%.%') THEN 'long'
    WHEN bool_and({is_decimal('cell_value')}) THEN 'double'
    WHEN bool_and(lower(cell_value) IN ('true', 'false')) THEN 'boolean'
    ELSE 'string' END"""

_UNUSED_METER_HEADERS = """[
    'SENSOR_FLAG', 'OSP_ID', 'SMART_METER_FLAG', 'PCO_BEAT', 'OLD_RATE_AREA', 'PARITY_DIGIT_POSITION', 'ORIENTATION',
    'LEGISLATION_REF', 'LEGISLATION_DT', 'COMMENTS', 'NFC_KEY', 'SPT_CODE', 'data_as_of', 'data_loaded_at']"""

CSV_CELL_SCAN = f"WITH {PARSED_FILES} SELECT * EXCLUDE (is_first) FROM cells"

CSV_TYPE_INFERENCE = f"""
WITH {PARSED_FILES}
SELECT delivery_id, column_no, column_name,
    if(data_records > 0 AND count(cell_value) = 0, 'double', {_NARROWEST_TYPE}) AS inferred_type,
    count(cell_value) AS present_values, data_records - count(cell_value) AS missing_values
FROM columns LEFT JOIN cells USING (delivery_id, column_no, column_name)
GROUP BY delivery_id, column_no, column_name, data_records"""

CSV_MALFORMED_RECORDS = f"""
WITH {PARSED_FILES}
SELECT delivery_id, record_no,
    CASE WHEN texts IS NULL THEN 'open_quote' WHEN len(texts) < len(header) THEN 'too_few_fields'
        WHEN len(texts) > len(header) THEN 'too_many_fields' END AS problem,
    len(texts)::INT AS field_count, len(header)::INT AS header_fields
FROM records JOIN files USING (delivery_id) WHERE problem IS NOT NULL"""

CATEGORY_SCHEMA_REGISTER = f"""
WITH {_CATEGORIZED}
SELECT file_category_id, column_name, {_NARROWEST_TYPE} AS column_type, count(DISTINCT delivery_id) AS file_count
FROM owners JOIN audit_categories USING (file_category_id) JOIN columns USING (delivery_id)
LEFT JOIN cells USING (delivery_id, column_no, column_name, is_first)
WHERE schema_text IS NULL AND is_first
GROUP BY file_category_id, column_name"""

CATEGORY_SCHEMA_DRIFT = f"""
WITH {_CATEGORIZED},
found AS (
    SELECT delivery_id, file_category_id, column_name, column_no
    FROM owners JOIN schemas USING (file_category_id) JOIN columns USING (delivery_id) WHERE is_first)
SELECT delivery_id, column_name, file_category_id, if(column_no IS NULL, 'missing', 'unexpected') AS drift,
    declared_type
FROM declared FULL JOIN found USING (delivery_id, file_category_id, column_name)
WHERE column_no IS NULL OR declared_type IS NULL"""

CATEGORY_TYPED_READ = f"""
WITH {_CATEGORIZED}
SELECT delivery_id, record_no, column_name, declared_type, cell_value
FROM declared JOIN cells USING (delivery_id, column_name)
WHERE is_first AND cell_value IS NOT NULL AND CASE declared_type
    WHEN 'long' THEN {as_integer('cell_value', 'BIGINT')} IS NULL
    WHEN 'double' THEN NOT {is_decimal('cell_value')}
    WHEN 'boolean' THEN lower(cell_value) NOT IN ('true', 'false') END"""

INBOX_AUDITED_RUN = f"""
WITH {PARSED_FILES},
ages AS (
    SELECT delivery_id, bool_and({is_decimal('cell_value')}) AS are_numbers
    FROM cells WHERE column_name = 'Age' AND is_first GROUP BY delivery_id)
SELECT delivery_id,
    CASE WHEN NOT readable THEN 'read_failed'
        WHEN CASE {normalize_name('category_name')}
            WHEN 'sanfrancisco' THEN list_has_all(header, ['ON_OFFSTREET_TYPE', 'ACTIVE_METER_FLAG'])
                AND list_has_all(header, {_UNUSED_METER_HEADERS})
            WHEN 'socialmedia' THEN list_has_all(header, ['Gender', 'Age']) AND coalesce(are_numbers, true)
            ELSE true END THEN 'succeeded'
        ELSE 'transform_failed' END AS run_status,
    input_file_size, if(readable, data_records, 0) AS initial_count,
    if(run_status = 'succeeded', data_records, 0) AS processed_count
FROM files LEFT JOIN ages USING (delivery_id)"""

INBOX_CLEAN_CELLS = f"""
WITH {PARSED_FILES},
passed AS (
    SELECT *, {normalize_name('category_name')} AS job, TRY_CAST(cell_value AS DOUBLE) AS age
    FROM cells JOIN files USING (delivery_id) JOIN ({INBOX_AUDITED_RUN}) USING (delivery_id)
    WHERE is_first AND run_status = 'succeeded')
SELECT delivery_id, record_no, column_name, cell_value FROM passed
WHERE NOT (job = 'sanfrancisco' AND column_name IN {_UNUSED_METER_HEADERS})
UNION ALL SELECT delivery_id, record_no, 'ON_OFFSTREET_TYPE_DESC',
    CASE WHEN cell_value IN ('ON', 'OFF') THEN cell_value || '_STREET' END
FROM passed WHERE job = 'sanfrancisco' AND column_name = 'ON_OFFSTREET_TYPE'
UNION ALL SELECT delivery_id, record_no, 'ACTIVE_METER_FLAG_DESC', CASE cell_value {STATUS_LABELS} END
FROM passed WHERE job = 'sanfrancisco' AND column_name = 'ACTIVE_METER_FLAG'
UNION ALL SELECT delivery_id, record_no, 'Age Group',
    CASE WHEN age >= 0 AND age < 100 THEN 5 * floor(age / 5)::INT || '-' || 5 * floor(age / 5)::INT + 4 END
FROM passed WHERE job = 'socialmedia' AND column_name = 'Age'
UNION ALL SELECT delivery_id, record_no, 'GenderCode',
    CASE WHEN cell_value IN ('Male', 'Female', 'Other') THEN cell_value[1] END
FROM passed WHERE job = 'socialmedia' AND column_name = 'Gender'
"""

INBOX_REDELIVERIES = """
SELECT delivery_id, file_path,
    lag(CASE WHEN csv_text IS NOT NULL THEN delivery_id END IGNORE NULLS) OVER path AS previous_delivery_id,
    CASE WHEN csv_text IS NULL THEN 'missing' WHEN previous_delivery_id IS NULL THEN 'first'
        WHEN csv_text = lag(csv_text IGNORE NULLS) OVER path THEN 'same' ELSE 'changed' END AS verdict
FROM inbox_files WINDOW path AS (PARTITION BY file_path ORDER BY arrived_at, delivery_id)"""

INBOX_VALIDATED_RUN = f"""
WITH {PARSED_FILES},
answers AS (SELECT * FROM files WHERE {normalize_name('category_name')} = 'socialmedia'),
given AS (SELECT * FROM cells SEMI JOIN answers USING (delivery_id) WHERE is_first AND cell_value IS NOT NULL),
errors AS (
    SELECT delivery_id, record_no, column_name, cell_value, CASE
        WHEN column_name = 'Gender' THEN CASE WHEN cell_value NOT IN ('Male', 'Female', 'Other') THEN 5 END
        WHEN column_name != 'Age' AND NOT ends_with(column_name, '(scale 1-10)') THEN NULL
        WHEN NOT {is_decimal('cell_value')} THEN 2
        WHEN column_name = 'Age' THEN CASE WHEN TRY_CAST(cell_value AS DOUBLE) NOT BETWEEN 0 AND 99 THEN 4 END
        WHEN TRY_CAST(cell_value AS DOUBLE) NOT BETWEEN 1 AND 10 THEN 4 END AS error_code
    FROM given WHERE error_code IS NOT NULL
    UNION ALL
    SELECT delivery_id, record_no, column_name, NULL, 1
    FROM (SELECT *, 'Daily Social Media Time (hrs)' AS column_name FROM records JOIN answers USING (delivery_id))
    ANTI JOIN given USING (delivery_id, record_no, column_name) WHERE readable AND record_no > 0)
SELECT delivery_id, CASE
        WHEN NOT readable THEN 'read_failed'
        WHEN NOT list_has_all(header, ['Age', 'Gender'])
            OR bool_or(column_name = 'Age' AND error_code = 2) OVER delivery THEN 'transform_failed'
        ELSE 'succeeded' END AS run_status,
    count(DISTINCT record_no) OVER delivery AS error_records,
    count(DISTINCT error_code || column_name) OVER delivery AS distinct_errors,
    record_no, column_name, error_code, cell_value
FROM answers LEFT JOIN errors USING (delivery_id) WINDOW delivery AS (PARTITION BY delivery_id)"""

INFERRED_SCHEMA_RUN = f"""
WITH {PARSED_FILES},
kinds AS (
    SELECT delivery_id, column_no, if(count(cell_value) = 0, 'double', {_NARROWEST_TYPE}) AS column_type
    FROM cells WHERE is_first GROUP BY ALL),
typed AS (
    SELECT delivery_id, record_no, column_name, column_type,
        if(column_type = 'long', TRY_CAST(cell_value AS BIGINT), NULL) AS long_value,
        if(column_type = 'double', TRY_CAST(cell_value AS DOUBLE), NULL) AS double_value,
        if(column_type = 'boolean', lower(cell_value) = 'true', NULL) AS boolean_value,
        if(column_type = 'string', cell_value, NULL) AS string_value
    FROM cells JOIN kinds USING (delivery_id, column_no)),
contents AS (
    SELECT delivery_id, list((long_value, double_value, boolean_value, string_value) ORDER BY column_name) AS content
    FROM typed GROUP BY delivery_id, record_no)
SELECT * FROM typed
JOIN (SELECT delivery_id, count(DISTINCT content) AS distinct_records FROM contents GROUP BY ALL) USING (delivery_id)"""

_MODEL_WIDTHS = """CASE
    WHEN model = 'crime' THEN CASE
        WHEN name IN ('incidentnum', 'incidentcode') THEN 50
        WHEN name IN ('category', 'resolution', 'pddistrict') THEN 100
        WHEN name IN ('description', 'address') THEN 255 END
    WHEN model = 'traffic' THEN NULL
    WHEN name = 'activemeterflag' THEN 1
    WHEN name IN ('metertype', 'sensorflag') THEN 10
    WHEN name IN ('onoffstreettype', 'reasoncode', 'smartmeterflag', 'capcolor', 'pcobeat', 'oldratearea',
        'paritydigitposition', 'orientation', 'legislationdt', 'workorder', 'collectionroute', 'collectionsubroute',
        'pmrroute', 'mspaystationid', 'nfckey', 'sptcode', 'supervisordistrict') THEN 50
    WHEN name IN ('streetname', 'postid', 'metervendor', 'metermodel', 'legislationref', 'collectionroutedesc',
        'collectionsubroutedesc', 'shape', 'analysisneighborhood', 'jurisdiction') THEN 255 END"""

INBOX_MODEL_LOAD = f"""
WITH {PARSED_FILES},
named AS (
    SELECT delivery_id, record_no, lower(replace(column_name, '_', '')) AS name,
        first(cell_value ORDER BY column_no) AS value
    FROM cells GROUP BY ALL),
models AS (
    SELECT delivery_id, min(list_position(['objectid', 'incidentnum', 'caseid'], name)) AS kind,
        ['parking', 'crime', 'traffic'][kind] AS model
    FROM named GROUP BY delivery_id HAVING kind IS NOT NULL),
reports AS (
    SELECT model, delivery_id, record_no,
        max(value) FILTER (name = ['objectid', 'incidentnum', 'caseid'][kind]) AS key_text,
        max(value) FILTER (name = ['latitude', 'latitude', 'tblatitude'][kind]) AS north,
        max(value) FILTER (name = ['longitude', 'longitude', 'tblongitude'][kind]) AS east,
        max(value) FILTER (name = ['streetname', 'address', 'primaryrd'][kind]) AS place,
        max(value) FILTER (name = 'streetnum' AND model = 'parking') AS street_num,
        max(value) FILTER (name = 'dataupdatedat' AND model = 'traffic') AS updated,
        coalesce(bool_or(length(rtrim(value, ' ')) > {_MODEL_WIDTHS}), false) AS too_wide
    FROM named JOIN models USING (delivery_id) GROUP BY ALL)
SELECT model,
    if(model = 'crime', upper(rtrim(key_text, ' ')), {as_integer('key_text', 'BIGINT')}::VARCHAR) AS record_key,
    delivery_id, record_no,
    if({is_decimal('north')}, TRY_CAST(north AS DOUBLE), NULL) AS latitude,
    if({is_decimal('east')}, TRY_CAST(east AS DOUBLE), NULL) AS longitude, place
FROM reports
WHERE NOT too_wide AND (model = 'crime' OR record_key IS NOT NULL) AND (model != 'parking' OR place IS NOT NULL)
    AND (street_num IS NULL OR {as_integer('street_num')} IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY model, record_key ORDER BY {as_time('updated')} DESC NULLS LAST,
    if(model = 'crime', 1, -1) * delivery_id, if(model = 'crime', 1, -1) * record_no) = 1"""
