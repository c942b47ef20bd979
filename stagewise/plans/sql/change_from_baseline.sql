WITH c AS ({{clean_visits}}),
b AS (
    SELECT *, max(CASE WHEN t = 1 THEN y END) OVER (PARTITION BY study_id, stage, subject_id) AS bsl FROM c
)
SELECT study_id, stage, subject_id, t, arm, y, bsl, CASE WHEN t <> 1 THEN y - bsl END AS chg FROM b
