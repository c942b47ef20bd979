WITH p AS ({{change_from_baseline}})
SELECT study_id, stage, subject_id, max(arm) AS arm,
       CAST(count(*) FILTER (WHERE t BETWEEN 2 AND 10 AND chg IS NOT NULL) AS INTEGER) AS n_visits,
       max(CASE WHEN y IS NOT NULL THEN t END) AS last_visit,
       count(*) FILTER (WHERE t BETWEEN 2 AND 10 AND chg IS NOT NULL) = 9 AS complete
FROM p
GROUP BY study_id, stage, subject_id
