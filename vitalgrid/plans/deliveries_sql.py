"""DuckDB SQL queries for the results of loading follow-up files and late-arriving rows."""

from vitalgrid.plans.features_sql import CLEAN, DECIMAL_PATTERN, number

_FIELD_PATTERN = """("([^"]|"")*"|[^",]*)"""
_TIME_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_ID_PATTERN = "[0-9]{1,18}"


def _parse_id_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{_ID_PATTERN}') THEN TRY_CAST({expr} AS BIGINT) END"


def _parse_timestamp_sql(expr: str) -> str:
    format_check = f"regexp_full_match({expr}, '{_TIME_PATTERN}') AND NOT starts_with({expr}, '0000')"
    return f"CASE WHEN {format_check} THEN TRY_CAST({expr} AS TIMESTAMP) END"


def _field_by_name_sql(name: str) -> str:
    return f"fields[list_position(names, '{name}')]"


LINES = f"""
split_lines AS (
    SELECT *, regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') AS well_formed,
           [nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},', 1)] AS fields
    FROM chart_lines
),
headers AS (
    SELECT file_name, line_text AS header_text, [lower(field) FOR field IN fields] AS names
    FROM split_lines WHERE line_no = 1
),
judged AS (
    SELECT *, {_parse_id_sql(_field_by_name_sql("row_id"))} AS row_id,
           CASE WHEN line_text = '' THEN 'blank'
                WHEN line_text = header_text THEN 'repeated_header'
                WHEN NOT well_formed THEN 'bad_quoting'
                WHEN len(fields) IS DISTINCT FROM len(names) THEN 'field_count'
                WHEN row_id IS NULL THEN 'bad_row_id' END AS reason
    FROM split_lines LEFT JOIN headers USING (file_name) WHERE line_no > 1
),
accepted AS (
    SELECT line_id, row_id, {_parse_id_sql(_field_by_name_sql("hadm_id"))} AS hadm_id, {_field_by_name_sql("itemid")} AS itemid,
           {_parse_timestamp_sql(_field_by_name_sql("charttime"))} AS charttime, {number(_field_by_name_sql("valuenum"))} AS valuenum,
           row_number() OVER (PARTITION BY row_id ORDER BY delivered_at DESC, file_name DESC, line_no DESC) = 1 AS wins
    FROM judged WHERE reason IS NULL
)"""

PARSE_CHART_LINES = f"WITH {LINES} SELECT * EXCLUDE (wins) FROM accepted"

QUARANTINE_CHART_LINES = f"""
WITH {LINES} SELECT line_id, file_name, line_no, reason, line_text FROM judged WHERE reason IS NOT NULL
"""

INFER_COLUMN_TYPES = f"""
WITH {LINES},
named AS (SELECT file_name, generate_subscripts(names, 1) AS column_no, unnest(names) AS column_name FROM headers),
entries AS (
    SELECT file_name, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS entry
    FROM judged WHERE reason IS NULL OR reason = 'bad_row_id'
)
SELECT file_name, column_no::INTEGER AS column_no, column_name, count(entry) AS filled,
       CASE WHEN count(entry) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(entry, '[+-]?{_ID_PATTERN}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(entry, '{DECIMAL_PATTERN}'))
                AND count({number("entry")}) = count(entry) THEN 'double'
            WHEN count({_parse_timestamp_sql("entry")}) = count(entry) THEN 'timestamp'
            ELSE 'string' END AS inferred_type
FROM named LEFT JOIN entries USING (file_name, column_no) GROUP BY ALL
"""

MERGE_CHART_DELIVERIES = f"""
WITH {LINES}
SELECT row_id, hadm_id, itemid, charttime, valuenum,
       if(row_id IN (SELECT row_id FROM chartevents), 'updated', 'inserted') AS origin
FROM accepted WHERE wins
UNION
SELECT row_id, hadm_id, itemid, charttime, {number("valuenum")}, 'kept'
FROM chartevents ANTI JOIN accepted USING (row_id)
"""

REFRESH_HOURLY_MEANS = f"""
WITH {CLEAN}
SELECT hadm_id, concept, hour_bin, avg(value) AS mean_value, count(*) AS readings,
       CASE WHEN bool_and(late) THEN 'inserted' WHEN bool_or(late) THEN 'updated' ELSE 'kept' END AS origin
FROM (SELECT *, coalesce(storetime > charttime + INTERVAL 24 HOURS, false) AS late FROM clean)
WHERE hour_bin < 48 GROUP BY ALL
"""
