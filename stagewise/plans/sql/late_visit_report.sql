SELECT study_id,
       count(*) AS "rows",
       count(*) FILTER (WHERE epoch_us(recorded_at) - epoch_us(measured_at) > 30 * 86400000000) AS late_rows,
       max(epoch_us(recorded_at) - epoch_us(measured_at)) / CAST(86400000000 AS DOUBLE) AS max_delay_days,
       min(measured_at) AS first_measured_at,
       max(recorded_at) AS last_recorded_at
FROM visits
GROUP BY study_id
