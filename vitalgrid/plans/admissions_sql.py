"""DuckDB reference queries for the admission-level features and reports."""

from vitalgrid.plans.features_sql import COHORT, DEMOGRAPHICS, HISTORY
from vitalgrid.presets import HISTORY_CODES

HISTORY_FEATURES = f"WITH {HISTORY} SELECT * FROM history"

PRIOR_DIAGNOSES = f"WITH {HISTORY} SELECT * FROM known_before"

PATIENT_DIAGNOSIS_TIMELINE = f"""
WITH {HISTORY}
SELECT subject_id, list(struct_pack(admittime, icd9_code) ORDER BY admittime, icd9_code) AS entries
FROM dated GROUP BY subject_id
"""

MORTALITY_BY_PRIOR_DIAGNOSIS = f"""
WITH {COHORT}, {HISTORY},
labelled AS (SELECT hadm_id, hospital_expire_flag AS label FROM cohort WHERE label IS NOT NULL),
listed AS (SELECT unnest(range(25))::INTEGER AS flag_no, unnest({list(HISTORY_CODES)}) AS icd9_code),
counted AS (
    SELECT flag_no, icd9_code, count(hadm_id) AS flagged, count(*) FILTER (label = 1) AS deaths
    FROM listed LEFT JOIN (SELECT * FROM known_before JOIN labelled USING (hadm_id)) USING (icd9_code) GROUP BY ALL
)
SELECT *, flagged / nullif((SELECT count(*) FROM labelled), 0) AS prevalence, deaths / nullif(flagged, 0) AS death_rate
FROM counted
"""

ADMISSION_AGE_GROUPS = f"WITH {DEMOGRAPHICS} SELECT * FROM grouped"

CATEGORY_DICTIONARY = f"WITH {DEMOGRAPHICS} SELECT * FROM dictionary"

STATIC_FEATURES = f"WITH {DEMOGRAPHICS} SELECT * FROM demographics"

MORTALITY_BY_CATEGORY = f"""
WITH {COHORT}, {DEMOGRAPHICS}
SELECT attribute, code, category, count(*) AS admissions, count(*) FILTER (hospital_expire_flag = 1) AS deaths,
       count(*) FILTER (hospital_expire_flag = 1) / count(*) AS death_rate
FROM coded JOIN cohort USING (hadm_id)
WHERE hospital_expire_flag IS NOT NULL GROUP BY ALL
"""
