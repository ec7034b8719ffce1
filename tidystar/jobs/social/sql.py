"""DuckDB reference SQL for the expected results of the social survey queries."""

from tidystar.jobs.sql import NULL_MARKERS, nullify_markers, normalize_name

COUNTRIES = "['United States', 'Canada', 'United Kingdom', 'Australia', 'India']"
PLATFORMS = "['Facebook', 'Instagram', 'Twitter', 'TikTok', 'YouTube']"
_COUNTRY_CODES = "['US', 'CA', 'GB', 'AU', 'IN']"

_STATIC_DIMENSION_IDS = f"""list_position({COUNTRIES}, country)::BIGINT AS country_id,
    list_position({PLATFORMS}, primary_platform)::BIGINT AS platform_id"""

SOCIAL_CLEAN = f"""
SELECT *, CASE WHEN age BETWEEN 0 AND 99 THEN (age - age % 5) || '-' || (age - age % 5 + 4) END AS age_group,
    CASE WHEN gender IN ('Male', 'Female', 'Other') THEN gender[1] END AS gender_code
FROM {nullify_markers('social_survey')}"""

_KEYED_CTES = f"""
firsts AS (
    SELECT *, min(row_id) OVER (PARTITION BY gender) AS g, min(row_id) OVER (PARTITION BY age_group) AS a
    FROM ({SOCIAL_CLEAN})),
keyed AS (
    SELECT * EXCLUDE (g, a), dense_rank() OVER (ORDER BY g) AS gender_id,
        dense_rank() OVER (ORDER BY a) AS age_group_id, {_STATIC_DIMENSION_IDS}
    FROM firsts)"""

# One row per response and validation rule.
RULE_RESULTS_CTE = f"""verdicts AS (
    SELECT row_id, batch_date, user_id, column_name, error_code, coalesce(breaks, false) AS broken
    FROM {nullify_markers('social_survey')}, LATERAL (VALUES
        ('daily_social_media_hrs', 1, daily_social_media_hrs IS NULL),
        ('age', 4, age < 0 OR age > 99),
        ('fatigue_level', 4, fatigue_level < 1 OR fatigue_level > 10),
        ('tech_savviness_level', 4, tech_savviness_level < 1 OR tech_savviness_level > 10),
        ('sleep_quality', 4, sleep_quality < 1 OR sleep_quality > 10),
        ('isolation_feeling', 4, isolation_feeling < 1 OR isolation_feeling > 10),
        ('gender', 5, gender NOT IN ('Male', 'Female', 'Other'))) AS rules(column_name, error_code, breaks))"""

SOCIAL_NORMALIZE = f"WITH {_KEYED_CTES} SELECT * EXCLUDE (age, gender, country, primary_platform) FROM keyed"

SOCIAL_RAW_TO_STAR = f"""
WITH {_KEYED_CTES}
SELECT 'gender_ref' AS ref_table, gender_id AS member_id, gender AS member_name, NULL::VARCHAR AS member_code,
    count(*) AS fact_rows FROM keyed GROUP BY ALL
UNION ALL SELECT 'age_group_ref', age_group_id, age_group, NULL, count(*) FROM keyed GROUP BY ALL
UNION ALL SELECT 'country_ref', n, {COUNTRIES}[n], {_COUNTRY_CODES}[n],
    (SELECT count(*) FROM keyed WHERE country_id = n) FROM range(1, 6) AS ids(n)
UNION ALL SELECT 'platform_ref', n, {PLATFORMS}[n], (1000 + n)::VARCHAR,
    (SELECT count(*) FROM keyed WHERE platform_id = n) FROM range(1, 6) AS ids(n)"""

SOCIAL_VALIDATED_LOAD = f"""
WITH {RULE_RESULTS_CTE},
different AS (
    SELECT batch_date, count(*) AS distinct_records
    FROM (SELECT DISTINCT * EXCLUDE (row_id) FROM {nullify_markers('social_survey')}) GROUP BY batch_date)
SELECT batch_date, count(DISTINCT row_id) AS initial_count,
    count(DISTINCT row_id) - count(DISTINCT row_id) FILTER (broken) AS processed_count,
    count(DISTINCT row_id) FILTER (broken) AS error_records, count(*) FILTER (broken) AS column_errors,
    count(DISTINCT column_name) FILTER (broken) AS distinct_errors, distinct_records
FROM verdicts JOIN different USING (batch_date) GROUP BY batch_date, distinct_records"""

SOCIAL_INCREMENTAL_NORMALIZE = f"""
WITH arrived AS (
    SELECT *, row_number() OVER (ORDER BY batch_date, row_id) AS n FROM ({SOCIAL_CLEAN}) WHERE user_id IS NOT NULL),
firsts AS (SELECT *, min(n) OVER (PARTITION BY gender) AS g, min(n) OVER (PARTITION BY age_group) AS a FROM arrived)
SELECT user_id, row_id, count(*) OVER (PARTITION BY user_id) AS answers, age_group,
    dense_rank() OVER (ORDER BY g) AS gender_id, dense_rank() OVER (ORDER BY a) AS age_group_id, {_STATIC_DIMENSION_IDS}
FROM firsts QUALIFY n = max(n) OVER (PARTITION BY user_id)"""

VALIDATE_SURVEY_ROWS = f"""
WITH {RULE_RESULTS_CTE}
SELECT row_id, user_id, (count(*) FILTER (broken))::INT AS error_count,
    string_agg(column_name || ':' || error_code, ',' ORDER BY column_name) FILTER (broken) AS broken_rules
FROM verdicts GROUP BY row_id, user_id"""

COLUMN_ERROR_LOG = f"""
WITH {RULE_RESULTS_CTE},
errors AS (
    SELECT *, column_name || ': ' || CASE error_code WHEN 1 THEN 'required' WHEN 4 THEN 'range'
        ELSE 'allowed value' END AS message
    FROM verdicts WHERE broken),
known AS (
    SELECT message, min(error_id) AS id
    FROM errors LEFT JOIN audit_messages ON {normalize_name('error_message')} = message GROUP BY message),
catalog AS (
    SELECT message, coalesce(id, (SELECT coalesce(max(error_id), 0) FROM audit_messages)
        + row_number() OVER (PARTITION BY id ORDER BY message)) AS error_id
    FROM known)
SELECT row_id, column_name,
    (SELECT coalesce(max(record_id), 0) FROM audit_record_errors) + dense_rank() OVER (ORDER BY row_id) AS record_id,
    error_code, error_id, message AS error_message
FROM errors JOIN catalog USING (message)"""

COUNTRY_ALIAS_LOOKUP = f"""
SELECT row_id, country,
    CASE WHEN spelling IN ('united states', 'us', 'usa') THEN 1 WHEN spelling IN ('canada', 'ca') THEN 2
        WHEN spelling IN ('united kingdom', 'gb', 'uk') THEN 3 WHEN spelling IN ('australia', 'au') THEN 4
        WHEN spelling IN ('india', 'in') THEN 5 END::BIGINT AS country_id,
    {_COUNTRY_CODES}[country_id] AS country_code,
    CASE WHEN country IS NULL OR country IN {NULL_MARKERS} THEN 'missing' WHEN country IN {COUNTRIES} THEN 'name'
        WHEN country_id IS NOT NULL THEN 'alias' ELSE 'unmatched' END AS matched_by
FROM (SELECT *, lower(trim(country, ' ')) AS spelling FROM social_survey)"""

USERS_BY_AGE_GROUP_AND_PLATFORM = f"""
WITH {_KEYED_CTES}
SELECT age_group_id, platform_id, age_group, {PLATFORMS}[platform_id] AS platform_name, count(*) AS answers,
    count(DISTINCT user_id) AS user_count
FROM keyed GROUP BY ALL"""

SURVEY_STAR_CUBE = f"""
WITH {_KEYED_CTES}
SELECT a AS age_group, g AS gender_code, c AS country_code, p AS platform_name, count(*) AS answers,
    avg(daily_social_media_hrs) FILTER (daily_social_media_hrs BETWEEN 0 AND 24) AS avg_social_hrs,
    avg(screen_hrs) FILTER (screen_hrs BETWEEN 0 AND 24) AS avg_screen_hrs
FROM keyed k, unnest([k.age_group, 'ALL']) AS ages(a), unnest([k.gender_code, 'ALL']) AS genders(g),
    unnest([{_COUNTRY_CODES}[country_id], 'ALL']) AS countries(c),
    unnest([{PLATFORMS}[platform_id], 'ALL']) AS platforms(p)
GROUP BY a, g, c, p"""
