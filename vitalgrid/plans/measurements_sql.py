"""DuckDB reference queries for the measurement jobs."""

from vitalgrid.plans.features_sql import ALL_STAGED, HOURLY, IN_RANGE

CLEAN_MEASUREMENTS = (
    f"WITH {HOURLY} SELECT row_id, hadm_id, itemid, concept, hour_bin, value FROM clean"
)

CONCEPT_QUANTILES = f"WITH {HOURLY} SELECT * FROM quantiles"

QUANTILE_SCALED_MEASUREMENTS = f"WITH {HOURLY} SELECT row_id, hadm_id, concept, hour_bin, value, scaled FROM scaled"

MAX_SCALED_MEASUREMENTS = f"""
WITH {HOURLY}
SELECT row_id, hadm_id, concept, hour_bin, value, CASE WHEN max_value = 0 THEN 0 ELSE value / max_value END AS scaled
FROM clean JOIN quantiles USING (concept)
"""

HOURLY_MEANS = f"WITH {HOURLY} SELECT * FROM cells"

_HOUR_COLUMNS = ", ".join(
    f"avg(CASE WHEN hour_bin = {hour} THEN scaled END) AS h{hour}" for hour in range(48)
)
HOURLY_MEANS_WIDE = (
    f"WITH {HOURLY} SELECT hadm_id, concept, {_HOUR_COLUMNS} FROM scaled GROUP BY ALL"
)

FLOOR_BINNED_MEANS = f"""
WITH {ALL_STAGED}
SELECT hadm_id, c.concept, CAST(seconds // 43200 AS INTEGER) AS bin_no,
       avg((reading + unit_offset) * unit_factor) AS mean_value, count(*) AS readings
FROM anchored c JOIN item_rules USING (itemid) JOIN admissions USING (hadm_id)
WHERE charttime >= admittime AND reading IS NOT NULL AND {IN_RANGE}
GROUP BY ALL
"""

FILLED_SERIES = f"WITH {HOURLY} SELECT * FROM filled"

FORWARD_FILLED_SERIES = f"""
WITH {HOURLY}
SELECT hadm_id, concept, list(latest ORDER BY hour_bin) AS series
FROM (
    SELECT *, last_value(mean_value IGNORE NULLS) OVER (PARTITION BY hadm_id, concept ORDER BY hour_bin) AS latest
    FROM grid LEFT JOIN cells USING (hadm_id, concept, hour_bin)
)
GROUP BY ALL
"""

CONCEPT_FILL_MEANS = f"""
WITH {HOURLY}
SELECT concept, CAST(row_number() OVER (ORDER BY concept) - 1 AS INTEGER) AS column_no, avg(value) AS fill_mean,
       count(DISTINCT hadm_id) AS admissions_with,
       (SELECT count(DISTINCT hadm_id) FROM filled) - count(DISTINCT hadm_id) AS admissions_imputed,
       count(*) FILTER (origin = 'observed') AS observed_cells
FROM filled GROUP BY concept
"""

HOURLY_CELL_MAPS = f"""
WITH {HOURLY}
SELECT hadm_id, map_from_entries(list((concept || '_' || hour_bin, value))) AS cells,
       max(value) FILTER (concept = 'Lactate' AND hour_bin = 47) AS last_lactate
FROM filled GROUP BY hadm_id
"""

HOURLY_PROFILE_BY_OUTCOME = f"""
WITH {HOURLY}
SELECT hospital_expire_flag AS label, concept, hour_bin, count(*) AS admissions, avg(mean_value) AS mean_value
FROM cells JOIN admissions USING (hadm_id)
WHERE hospital_expire_flag IS NOT NULL GROUP BY ALL
"""
