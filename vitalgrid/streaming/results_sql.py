"""DuckDB SQL for the expected result of each streaming job once all input has been processed."""

from vitalgrid.plans.deliveries_sql import LINES
from vitalgrid.plans.evaluation_sql import LEARNING_CURVE
from vitalgrid.plans.features_sql import ALL_STAGED, CELLS, CLEAN, VISITS

STAGED_CHART_ROWS = f"""
WITH {ALL_STAGED} SELECT row_id, hadm_id, itemid, charttime, valuenum, concept, hour_bin FROM staged
"""

DEDUPLICATED_HOURLY_MEANS = f"""
WITH {CLEAN}
SELECT hadm_id, concept, hour_bin, avg(value) AS mean_value, count(*) AS readings
FROM (SELECT DISTINCT * FROM clean) WHERE hour_bin < 48 GROUP BY ALL
"""

LATEST_MEASUREMENTS = f"""
WITH {CLEAN}, {CELLS} SELECT * FROM cells QUALIFY hour_bin = max(hour_bin) OVER (PARTITION BY hadm_id, concept)
"""

NEWEST_DELIVERED_ROWS = f"""
WITH {LINES} SELECT row_id, line_id, hadm_id, itemid, charttime, valuenum FROM accepted WHERE wins
"""

VISIT_SEQUENCES = (
    f"WITH {VISITS} SELECT split, subject_id, sequence FROM visit_sequences"
)

EPOCH_METRICS = f"SELECT * EXCLUDE (score_auc) FROM ({LEARNING_CURVE})"
