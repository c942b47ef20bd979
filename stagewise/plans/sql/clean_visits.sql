-- Current value of every scheduled visit: latest recorded_at, larger y, null y last;
-- the subject's arm is the majority over its current rows, ties to 0.
WITH entries AS (
    SELECT study_id, stage, subject_id, t, arm AS row_arm, y, measured_at, recorded_at,
           lower(regexp_replace(source, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS source
    FROM visits
    WHERE t BETWEEN 1 AND 10
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY study_id, stage, subject_id, t
        ORDER BY recorded_at DESC NULLS LAST, y DESC NULLS LAST, measured_at DESC NULLS LAST,
                 source DESC NULLS LAST, row_arm DESC NULLS LAST) AS pick
    FROM entries
), current_rows AS (
    SELECT * FROM ranked WHERE pick = 1
), arms AS (
    SELECT study_id, stage, subject_id,
           CASE WHEN count(*) FILTER (WHERE row_arm = 1) > count(*) FILTER (WHERE row_arm = 0)
                THEN 1 ELSE 0 END AS arm
    FROM current_rows
    GROUP BY study_id, stage, subject_id
)
SELECT c.study_id, c.stage, c.subject_id, c.t, a.arm, c.y, c.measured_at, c.recorded_at, c.source
FROM current_rows c JOIN arms a USING (study_id, stage, subject_id)
