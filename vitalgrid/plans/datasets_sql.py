"""DuckDB SQL queries for the hourly datasets."""

from vitalgrid.plans.features_sql import (
    CLEAN,
    COMBINED,
    FIT_ON_ALL,
    FIT_ON_TRAIN,
    HOURLY,
    LEGACY_CLEAN,
    MATRICES,
)

TEMPORAL_DATASET = f"WITH {HOURLY} SELECT hadm_id, label, sequence FROM temporal"

LEGACY_TEMPORAL_DATASET = f"WITH {LEGACY_CLEAN}, {FIT_ON_ALL}, {MATRICES} SELECT hadm_id, label, sequence FROM temporal"

TRAIN_FITTED_DATASET = (
    f"WITH {CLEAN}, {FIT_ON_TRAIN}, {MATRICES} SELECT * FROM temporal"
)

COMBINED_DATASET = f"WITH {COMBINED} SELECT * FROM combined"

BOTH_VARIANTS = f"""
WITH {COMBINED}
SELECT 'temporal_only' AS variant, hadm_id, label, sequence FROM temporal
UNION ALL SELECT 'temporal_and_static', * FROM combined
"""

SPARSE_DATASET = f"""
WITH {COMBINED},
steps AS (SELECT hadm_id, unnest(sequence) AS step, unnest(range(48)) AS hour_bin FROM combined),
entries AS (SELECT hadm_id, hour_bin, unnest(range(len(step))) AS column_no, unnest(step) AS value FROM steps),
listed AS (
    SELECT hadm_id,
           list(struct_pack(hour_bin := hour_bin::INTEGER, column_no := column_no::INTEGER, value := value)
                ORDER BY hour_bin, column_no) AS cells
    FROM entries WHERE abs(value) >= 1e-9 GROUP BY hadm_id
)
SELECT hadm_id, label, len(sequence)::INTEGER AS steps, len(sequence[1])::INTEGER AS width, coalesce(cells, []) AS cells
FROM combined LEFT JOIN listed USING (hadm_id)
"""
