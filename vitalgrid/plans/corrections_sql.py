"""DuckDB SQL query for the hourly dataset with all follow-up files applied."""

from vitalgrid.plans.deliveries_sql import LINES
from vitalgrid.plans.features_sql import HOURLY, IN_RANGE, SECONDS

CORRECTED_DATASET = f"""
WITH {HOURLY}, {LINES},
remaining AS (
    SELECT hadm_id, concept, hour_bin, value, false AS delivered FROM clean ANTI JOIN accepted USING (row_id)
    UNION ALL
    SELECT hadm_id, concept, round({SECONDS} / 3600), (reading + unit_offset) * unit_factor, true
    FROM (SELECT *, valuenum AS reading FROM accepted WHERE wins) c
    JOIN item_rules USING (itemid) JOIN cohort a USING (hadm_id)
    WHERE reading IS NOT NULL AND {IN_RANGE}
),
corrected_cells AS (
    SELECT hadm_id, concept, hour_bin, avg(if(q05 = q95, value, (value - q05) / (q95 - q05))) AS mean,
           count_if(delivered) AS delivered
    FROM remaining JOIN quantiles USING (concept) SEMI JOIN fill_means USING (concept)
    WHERE hour_bin BETWEEN 0 AND 47 GROUP BY ALL
),
corrected_grid AS (
    SELECT hadm_id, concept, hour_bin, delivered, coalesce(
        last_value(mean IGNORE NULLS) OVER (series ROWS UNBOUNDED PRECEDING),
        first_value(mean IGNORE NULLS) OVER (series ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
        fill_mean
    )::FLOAT AS cell
    FROM (SELECT DISTINCT hadm_id FROM corrected_cells) CROSS JOIN fill_means CROSS JOIN range(48) hours(hour_bin)
    LEFT JOIN corrected_cells USING (hadm_id, concept, hour_bin)
    WINDOW series AS (PARTITION BY hadm_id, concept ORDER BY hour_bin)
),
corrected_rows AS (
    SELECT hadm_id, hour_bin, sum(delivered) AS delivered, list(cell ORDER BY concept) AS step
    FROM corrected_grid GROUP BY ALL
)
SELECT hadm_id, hospital_expire_flag AS label, sum(delivered)::BIGINT AS delivered_readings,
       list(step ORDER BY hour_bin) AS sequence
FROM corrected_rows JOIN admissions USING (hadm_id)
WHERE hospital_expire_flag IS NOT NULL GROUP BY ALL
"""
