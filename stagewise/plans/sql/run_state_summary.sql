WITH c AS ({{clean_run_log}})
SELECT env, size, count(*) AS runs,
       count(*) FILTER (WHERE state = 'completed') AS completed,
       count(*) FILTER (WHERE state = 'failed') AS failed,
       count(*) FILTER (WHERE state = 'running') AS running,
       count(*) FILTER (WHERE state = 'timeout') AS timeout,
       avg(CASE WHEN state = 'completed' AND elapsed_ms > 0 THEN elapsed_ms / 1000.0 END) AS mean_seconds,
       (count(*) FILTER (WHERE state = 'failed') + count(*) FILTER (WHERE state = 'timeout')) / count(*) AS failure_rate
FROM c
GROUP BY env, size
