WITH v AS (SELECT * FROM ({{latest_bench_results}}) WHERE seconds IS NOT NULL),
f AS (
    SELECT *, row_number() OVER (PARTITION BY suite_id, size ORDER BY seconds, env) AS rf,
              row_number() OVER (PARTITION BY suite_id, size ORDER BY seconds DESC, env) AS rs
    FROM v
)
SELECT a.suite_id, a.size, a.env AS fastest_env, a.seconds AS fastest_seconds,
       b.env AS slowest_env, b.seconds AS slowest_seconds,
       CASE WHEN a.seconds > 0 THEN b.seconds / a.seconds END AS ratio
FROM f a JOIN f b ON a.suite_id = b.suite_id AND a.size = b.size AND a.rf = 1 AND b.rs = 1
