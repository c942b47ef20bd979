WITH p AS ({{change_from_baseline}}),
s AS (
    SELECT study_id, stage, subject_id FROM p
    GROUP BY study_id, stage, subject_id
    HAVING count(*) FILTER (WHERE t BETWEEN 2 AND 10 AND chg IS NOT NULL) = 9
)
SELECT p.study_id, p.stage, p.arm, p.t, count(*) AS n, avg(p.chg) AS mean_chg
FROM p JOIN s USING (study_id, stage, subject_id)
WHERE p.t BETWEEN 2 AND 10
GROUP BY p.study_id, p.stage, p.arm, p.t
