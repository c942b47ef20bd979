WITH w AS (SELECT DISTINCT ON (study_id, stage, subject_id) * FROM wide_scores),
u AS (
    SELECT study_id, stage, arm, subject_id,
           unnest([1, 2, 3, 4, 5, 6, 7, 8, 9, 10]) AS t,
           unnest([y1, y2, y3, y4, y5, y6, y7, y8, y9, y10]) AS y
    FROM w
)
SELECT study_id, stage, arm, subject_id, t, 't' || CAST(t AS VARCHAR) AS visit, y FROM u
