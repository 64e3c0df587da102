"""DuckDB reference queries for the batching jobs that use no randomness."""

from vitalgrid.plans.features_sql import VISITS

PADDED_VISIT_BATCHES = f"""
WITH {VISITS},
placed AS (
    SELECT *, (row_number() OVER (PARTITION BY split ORDER BY subject_id) - 1) // 100 AS batch_no
    FROM visit_sequences WHERE label IS NOT NULL
),
sized AS (
    SELECT *, max(len(sequence)) OVER batch AS longest,
           max(list_max([len(visit) FOR visit IN sequence])) OVER batch AS widest
    FROM placed WINDOW batch AS (PARTITION BY split, batch_no)
),
padded AS (
    SELECT *, [list_resize(coalesce(sequence[step + 1], []), widest, 0) FOR step IN range(longest)] AS matrix FROM sized
)
SELECT split, batch_no, list(subject_id ORDER BY subject_id) AS subject_ids, list(label ORDER BY subject_id) AS labels,
       list(len(sequence)::INTEGER ORDER BY subject_id) AS lengths, list(matrix ORDER BY subject_id) AS sequences
FROM padded GROUP BY split, batch_no
"""
