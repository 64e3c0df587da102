"""Common table expressions shared by the DuckDB queries. They favour readability over performance."""

from vitalgrid.presets import HISTORY_CODES, LEGACY_UNCHECKED_CONCEPTS

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def number(expr: str) -> str:
    """Return SQL that parses ``expr`` as a finite decimal, ignoring surrounding spaces. Invalid input yields null."""
    parsed = f"TRY_CAST(trim({expr}, ' ') AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, ' *{DECIMAL_PATTERN} *') AND isfinite({parsed}) THEN {parsed} END"


SECONDS = "date_diff('second', date_trunc('second', a.admittime), date_trunc('second', c.charttime))"

IN_RANGE = """(lo IS NULL OR reading > lo OR (lo_closed AND reading = lo))
    AND (hi IS NULL OR reading < hi OR (hi_closed AND reading = hi))"""

COHORT = """
cohort AS (
    SELECT * FROM admissions WHERE hadm_id IN (SELECT hadm_id FROM icustays WHERE los >= 1 AND NOT isnan(los))
)"""

STAGED = f"""{COHORT},
anchored AS (
    SELECT c.*, r.concept, {SECONDS} AS seconds, {number("c.valuenum")} AS reading
    FROM chart c JOIN item_rules r USING (itemid) JOIN cohort a USING (hadm_id)
),
staged AS (
    SELECT *, CAST(round(seconds / 3600) AS INTEGER) AS hour_bin FROM anchored WHERE hour_bin BETWEEN 0 AND 48
)"""

ALL_STAGED = f"chart AS (SELECT * FROM chartevents), {STAGED}"

CLEAN = f"""{ALL_STAGED},
clean AS (
    SELECT row_id, hadm_id, itemid, s.concept, hour_bin, charttime, storetime,
           (reading + unit_offset) * unit_factor AS value
    FROM staged s JOIN item_rules USING (itemid)
    WHERE reading IS NOT NULL AND {IN_RANGE}
)"""

LEGACY_RANGE_FILTER = f"(s.concept IN {LEGACY_UNCHECKED_CONCEPTS} OR ({IN_RANGE}))"

LEGACY_CLEAN = f"""{ALL_STAGED},
clean AS (
    SELECT hadm_id, s.concept, hour_bin, reading AS value
    FROM staged s JOIN item_rules USING (itemid)
    WHERE reading IS NOT NULL AND {LEGACY_RANGE_FILTER}
)"""

CELLS = """
cells AS (
    SELECT hadm_id, concept, hour_bin, avg(value) AS mean_value, count(*) AS readings
    FROM clean WHERE hour_bin < 48 GROUP BY ALL
)"""

FIT_ON_ALL = "fitting AS (SELECT hadm_id FROM admissions)"
FIT_ON_TRAIN = "fitting AS (SELECT hadm_id FROM admissions WHERE folder = 'train')"

MATRICES = """
quantiles AS (
    SELECT concept, count(*) AS readings,
           list(value ORDER BY value)[(5 * count(*) + 99) // 100] AS q05,
           list(value ORDER BY value)[(95 * count(*) + 99) // 100] AS q95,
           max(value) AS max_value
    FROM clean SEMI JOIN fitting USING (hadm_id) GROUP BY concept
),
scaled AS (
    SELECT clean.*, CASE WHEN q05 = q95 THEN value ELSE (value - q05) / (q95 - q05) END AS scaled
    FROM clean JOIN quantiles USING (concept)
),
scaled_cells AS (SELECT hadm_id, concept, hour_bin, avg(scaled) AS mean FROM scaled WHERE hour_bin < 48 GROUP BY ALL),
grid AS (
    SELECT hadm_id, concept, CAST(unnest(range(48)) AS INTEGER) AS hour_bin
    FROM (SELECT DISTINCT hadm_id, concept FROM scaled_cells)
),
carried AS (
    SELECT *,
           last_value(mean IGNORE NULLS) OVER (series ROWS UNBOUNDED PRECEDING) AS earlier,
           first_value(mean IGNORE NULLS) OVER (series ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS later
    FROM grid LEFT JOIN scaled_cells USING (hadm_id, concept, hour_bin)
    WINDOW series AS (PARTITION BY hadm_id, concept ORDER BY hour_bin)
),
filled AS (
    SELECT hadm_id, concept, hour_bin, coalesce(earlier, later) AS value,
           CASE WHEN mean IS NOT NULL THEN 'observed' WHEN earlier IS NOT NULL THEN 'forward' ELSE 'backward' END
               AS origin
    FROM carried
),
fill_means AS (SELECT concept, avg(value) AS fill_mean FROM filled SEMI JOIN fitting USING (hadm_id) GROUP BY concept),
matrix_columns AS (
    SELECT hadm_id, unnest((SELECT list(concept) FROM fill_means)) AS concept
    FROM (SELECT DISTINCT hadm_id FROM filled SEMI JOIN fill_means USING (concept))
),
matrix_rows AS (
    SELECT hadm_id, hour_bin, list(CAST(coalesce(value, fill_mean) AS FLOAT) ORDER BY concept) AS cells
    FROM (SELECT *, unnest(range(48)) AS hour_bin FROM matrix_columns)
    JOIN fill_means USING (concept) LEFT JOIN filled USING (hadm_id, concept, hour_bin)
    GROUP BY ALL
),
temporal AS (
    SELECT hadm_id, folder AS split, hospital_expire_flag AS label, list(cells ORDER BY hour_bin) AS sequence
    FROM matrix_rows JOIN admissions USING (hadm_id)
    WHERE hospital_expire_flag IS NOT NULL GROUP BY ALL
)"""

HOURLY = f"{CLEAN}, {CELLS}, {FIT_ON_ALL}, {MATRICES}"

HISTORY = f"""
dated AS (
    SELECT d.subject_id, d.icd9_code, a.admittime
    FROM diagnoses_icd d JOIN admissions a USING (hadm_id)
    WHERE d.icd9_code IS NOT NULL AND a.admittime IS NOT NULL
),
known_before AS (
    SELECT a.hadm_id, d.icd9_code, min(d.admittime) AS first_seen
    FROM admissions a JOIN dated d ON d.subject_id = a.subject_id AND d.admittime < a.admittime
    GROUP BY ALL
),
history AS (
    SELECT hadm_id, [CAST(list_contains(codes, code) AS DOUBLE) FOR code IN {list(HISTORY_CODES)}] AS flags
    FROM (SELECT hadm_id, list(icd9_code) AS codes FROM admissions LEFT JOIN known_before USING (hadm_id) GROUP BY ALL)
)"""

DEMOGRAPHICS = """
ages AS (
    SELECT hadm_id, CAST(round((epoch(admittime) - epoch(dob)) / (86400 * 365.242)) AS INTEGER) AS age,
           ethnicity, coalesce(marital_status, 'UNKNOWN_MARITAL') AS marital_status, insurance
    FROM admissions JOIN patients USING (subject_id)
),
cuts AS (
    SELECT DISTINCT unnest([ordered[(k * len(ordered) + 4) // 5] FOR k IN [1, 2, 3, 4]]) AS cut
    FROM (SELECT list(age ORDER BY age) AS ordered FROM ages WHERE age IS NOT NULL)
),
grouped AS (
    SELECT hadm_id, age,
           CASE WHEN age IS NOT NULL THEN
               ['very-young', 'young', 'normal', 'old', 'very-old'][1 + (SELECT count(*) FROM cuts WHERE cut <= age)]
           END AS age_group,
           ethnicity, marital_status, insurance
    FROM ages
),
categories AS (
    SELECT hadm_id, unnest([1, 2, 3, 4]) AS place,
           unnest(['age_group', 'ethnicity', 'marital_status', 'insurance']) AS attribute,
           unnest([age_group, ethnicity, marital_status, insurance]) AS category
    FROM grouped
),
dictionary AS (
    SELECT CAST(row_number() OVER (ORDER BY category NULLS FIRST) - 1 AS INTEGER) AS code, category,
           list(DISTINCT attribute ORDER BY attribute) AS used_in
    FROM categories GROUP BY category
),
coded AS (SELECT c.*, d.code FROM categories c JOIN dictionary d ON c.category IS NOT DISTINCT FROM d.category),
demographics AS (SELECT hadm_id, list(CAST(code AS DOUBLE) ORDER BY place) AS features FROM coded GROUP BY hadm_id)"""

COMBINED = f"""{HOURLY}, {HISTORY}, {DEMOGRAPHICS},
combined AS (
    SELECT hadm_id, label, [step || CAST(flags || features AS FLOAT[]) FOR step IN sequence] AS sequence
    FROM temporal JOIN history USING (hadm_id) JOIN demographics USING (hadm_id)
)"""

MAIN_CODE = "left(icd9_code, CASE WHEN starts_with(icd9_code, 'E') THEN 4 ELSE 3 END)"

VISITS = f"""
codes AS (
    SELECT folder AS split, 'diagnosis' AS domain, row_id, subject_id, hadm_id, {MAIN_CODE} AS code FROM diagnoses_icd
    UNION ALL SELECT folder, 'drug', row_id, subject_id, hadm_id, drg_code FROM medications
    UNION ALL SELECT folder, 'lab', row_id, subject_id, hadm_id, itemid FROM lab
),
vocabulary AS (
    SELECT *, CAST(row_number() OVER (ORDER BY domain, code) - 1 AS INTEGER) AS code_id
    FROM (SELECT DISTINCT domain, code FROM codes WHERE split = 'train' AND code IS NOT NULL)
),
encoded AS (SELECT split, domain, row_id, subject_id, hadm_id, code_id FROM codes JOIN vocabulary USING (domain, code)),
visits AS (
    SELECT split, e.subject_id, admittime, list(DISTINCT code_id ORDER BY code_id) AS codes
    FROM encoded e JOIN admissions a ON a.folder = e.split AND a.subject_id = e.subject_id AND a.hadm_id = e.hadm_id
    WHERE admittime IS NOT NULL GROUP BY ALL
),
visit_sequences AS (
    SELECT split, v.subject_id, m.mortality AS label, list(codes ORDER BY admittime) AS sequence
    FROM visits v LEFT JOIN mortality m ON m.folder = v.split AND m.subject_id = v.subject_id
    GROUP BY ALL
)"""
