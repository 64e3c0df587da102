"""DuckDB SQL queries for the data-quality reports."""

from vitalgrid.plans.features_sql import (
    ALL_STAGED,
    COHORT,
    COMBINED,
    HOURLY,
    IN_RANGE,
    LEGACY_RANGE_FILTER,
    SECONDS,
    VISITS,
    number,
)

SOURCE_KEY_AUDIT = " UNION ALL ".join(f"""
SELECT '{name}' AS source_table, count(*) AS total_rows,
       count(*) FILTER (s.hadm_id IS NULL) AS null_admission,
       count(*) FILTER (s.hadm_id IS NOT NULL AND a.hadm_id IS NULL) AS unknown_admission,
       count(*) FILTER (s.subject_id <> a.subject_id) AS other_patient,
       count(*) FILTER (s.subject_id = a.subject_id AND a.admittime IS NULL) AS no_admittime,
       count(*) FILTER (s.subject_id = a.subject_id AND a.admittime IS NOT NULL) AS matched
FROM {name} s LEFT JOIN admissions a ON a.hadm_id = s.hadm_id
""" for name in ("chartevents", "icustays", "diagnoses_icd", "medications", "lab"))

CHART_ITEM_USAGE = f"""
SELECT itemid, concept, count(row_id) AS chart_rows, count({number("valuenum")}) AS numeric_rows,
       count(DISTINCT hadm_id) AS admissions
FROM chartevents FULL JOIN item_rules USING (itemid)
WHERE itemid IS NOT NULL GROUP BY ALL
"""

CHART_ROW_FATES = f"""
WITH {COHORT}
SELECT CASE WHEN r.itemid IS NULL THEN 'unmapped_item'
            WHEN a.hadm_id IS NULL THEN 'no_admission'
            WHEN c.charttime IS NULL OR a.admittime IS NULL THEN 'no_time'
            WHEN round({SECONDS} / 3600) NOT BETWEEN 0 AND 48 THEN 'outside_window'
            WHEN member.hadm_id IS NULL THEN 'not_in_cohort'
            WHEN valuenum IS NULL THEN 'null_value'
            WHEN reading IS NULL THEN 'bad_number'
            WHEN NOT ({IN_RANGE}) THEN 'out_of_range'
            ELSE 'kept' END AS fate,
       count(*) AS chart_rows, count(DISTINCT c.hadm_id) AS admissions
FROM (SELECT *, {number("valuenum")} AS reading FROM chartevents) c
LEFT JOIN item_rules r ON r.itemid = c.itemid
LEFT JOIN admissions a ON a.hadm_id = c.hadm_id
LEFT JOIN cohort member ON member.hadm_id = c.hadm_id
GROUP BY ALL
"""

RANGE_PRESET_COMPARISON = f"""
WITH {ALL_STAGED}
SELECT s.concept, count(*) AS numeric_rows,
       count(*) FILTER ({IN_RANGE}) AS kept_rows,
       avg((reading + unit_offset) * unit_factor) FILTER ({IN_RANGE}) AS kept_mean,
       count(*) FILTER ({LEGACY_RANGE_FILTER}) AS legacy_rows,
       avg(reading) FILTER ({LEGACY_RANGE_FILTER}) AS legacy_mean
FROM staged s JOIN item_rules USING (itemid)
WHERE reading IS NOT NULL GROUP BY ALL
"""

VOCABULARY_COVERAGE = f"""
WITH {VISITS}
SELECT split, domain, count(*) AS total_rows, count(*) - count(code) AS null_rows,
       count(code) FILTER (code_id IS NULL) AS unseen_rows, count(DISTINCT code) AS distinct_codes,
       count(DISTINCT code) FILTER (code_id IS NULL) AS unseen_codes
FROM codes LEFT JOIN vocabulary USING (domain, code) GROUP BY ALL
"""

VALIDATE_HOURLY_DATASET = f"""
WITH {HOURLY},
present AS (
    SELECT hadm_id, count(*) AS averaged, 48 * count(DISTINCT concept) AS completed,
           (SELECT 48 * count(DISTINCT concept) FROM cells) AS possible
    FROM cells GROUP BY hadm_id
),
missing AS (
    SELECT hadm_id, hospital_expire_flag AS label, unnest(['averaged', 'filled', 'imputed']) AS stage,
           unnest([possible - averaged, possible - completed, 0]) AS gaps
    FROM present JOIN admissions USING (hadm_id)
),
counted AS (
    SELECT stage, count(hadm_id) AS admissions, 0::BIGINT AS short_matrices,
           coalesce(sum(gaps), 0)::BIGINT AS null_cells, count(*) FILTER (gaps > 0) AS matrices_with_nulls,
           count(hadm_id) - count(label) AS missing_labels
    FROM (SELECT unnest(['averaged', 'filled', 'imputed']) AS stage) LEFT JOIN missing USING (stage) GROUP BY stage
)
SELECT *, null_cells = 0 AND missing_labels = 0 AS passed FROM counted
"""

_SHAPE = (
    "label, len(sequence) AS steps, list_max([len(step) FOR step IN sequence]) AS width"
)

DATASET_SHAPES = f"""
WITH {COMBINED}, {VISITS},
shapes AS (
    SELECT 'temporal_only' AS dataset, {_SHAPE} FROM temporal
    UNION ALL SELECT 'temporal_and_static', {_SHAPE} FROM combined
    UNION ALL SELECT 'visits_' || split, {_SHAPE} FROM visit_sequences
)
SELECT dataset, count(*) AS samples, count(*) FILTER (label = 1) AS deaths, count(*) - count(label) AS unlabelled,
       min(steps)::INTEGER AS min_steps, max(steps)::INTEGER AS max_steps, max(width)::INTEGER AS max_width
FROM shapes GROUP BY dataset
"""
