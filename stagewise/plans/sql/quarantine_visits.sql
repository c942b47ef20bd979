SELECT study_id, stage, subject_id, t,
       count(*) AS "rows",
       count(*) FILTER (WHERE y IS NULL) AS null_y,
       max(recorded_at) AS last_recorded_at
FROM visits
WHERE t IS NULL OR t NOT BETWEEN 1 AND 10
GROUP BY study_id, stage, subject_id, t
