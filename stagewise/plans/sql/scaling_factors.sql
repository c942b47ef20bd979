WITH l AS ({{latest_bench_results}}),
w AS (
    SELECT *, lag(size) OVER (PARTITION BY suite_id, env ORDER BY size) AS previous_size,
              lag(seconds) OVER (PARTITION BY suite_id, env ORDER BY size) AS previous_seconds
    FROM l
)
SELECT suite_id, env, size, previous_size, seconds / previous_seconds AS factor
FROM w
WHERE previous_size IS NOT NULL AND seconds IS NOT NULL AND previous_seconds > 0
