"""DuckDB SQL queries for code vocabularies and visit sequences."""

from vitalgrid.plans.features_sql import MAIN_CODE, VISITS

SPLIT_CODES = """
SELECT folder AS split, 'diagnosis' AS domain, row_id, subject_id, hadm_id, icd9_code AS code FROM diagnoses_icd
UNION ALL SELECT folder, 'drug', row_id, subject_id, hadm_id, drg_code FROM medications
UNION ALL SELECT folder, 'lab', row_id, subject_id, hadm_id, itemid FROM lab
"""

DIAGNOSIS_ROLLUP = f"""
SELECT {MAIN_CODE} AS main_code, count(*) AS diagnosis_rows, count(DISTINCT icd9_code) AS full_codes,
       count(DISTINCT hadm_id) AS admissions, count(DISTINCT subject_id) AS patients
FROM diagnoses_icd WHERE icd9_code IS NOT NULL GROUP BY ALL
"""

CODE_VOCABULARY = f"WITH {VISITS} SELECT * FROM vocabulary"

EXTEND_VOCABULARY = f"""
WITH {VISITS},
unseen AS (
    SELECT domain, code FROM codes WHERE split = 'validation' AND code IS NOT NULL
    EXCEPT SELECT domain, code FROM vocabulary
)
SELECT *, false AS added FROM vocabulary
UNION ALL
SELECT *, (row_number() OVER (ORDER BY domain, code) - 1 + (SELECT count(*) FROM vocabulary))::INTEGER, true FROM unseen
"""

ENCODED_CODES = f"WITH {VISITS} SELECT * FROM encoded"

VISIT_CODE_SETS = f"""
WITH {VISITS}
SELECT split, subject_id, admittime,
       (row_number() OVER (PARTITION BY split, subject_id ORDER BY admittime))::INTEGER AS visit_no, codes
FROM visits
"""

VISIT_DATASET = f"WITH {VISITS} SELECT * FROM visit_sequences"

PADDED_VISIT_SEQUENCES = f"""
WITH {VISITS}
SELECT split, subject_id, label, len(sequence)::INTEGER AS steps, [len(visit)::INTEGER FOR visit IN sequence] AS widths,
       [list_resize(visit, widest, 0) FOR visit IN sequence] AS matrix
FROM (SELECT *, (SELECT max(len(codes)) FROM visits) AS widest FROM visit_sequences)
"""
