WITH w AS (SELECT DISTINCT study_id, stage, arm, subject_id FROM wide_scores),
r AS (SELECT *, row_number() OVER (PARTITION BY study_id, stage, arm ORDER BY subject_id) AS r FROM w)
SELECT study_id, stage, arm, subject_id,
       CAST(floor((r - 1) / 10) + 1 AS BIGINT) AS cohort,
       CAST(r % 10 + 1 AS INTEGER) AS position
FROM r
