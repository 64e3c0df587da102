"""DuckDB reference queries for the staging jobs."""

from vitalgrid.plans.features_sql import ALL_STAGED, STAGED

ICU_COHORT = """
SELECT hadm_id, a.subject_id, admittime, hospital_expire_flag AS label, count(*) AS qualifying_stays
FROM admissions a JOIN icustays USING (hadm_id)
WHERE los >= 1 AND NOT isnan(los) GROUP BY ALL
"""

STAGE_CHART_EVENTS = (
    f"WITH {ALL_STAGED} SELECT * EXCLUDE (seconds, reading) FROM staged"
)

STAGE_HEAD_SAMPLE = f"""
WITH chart AS (SELECT * FROM chartevents ORDER BY row_id LIMIT 500000), {STAGED}
SELECT row_id, hadm_id, itemid, charttime, valuenum, concept, hour_bin FROM staged
"""
