WITH v AS (SELECT * FROM ({{latest_bench_results}}) WHERE seconds IS NOT NULL),
w AS (
    SELECT *, row_number() OVER (PARTITION BY suite_id, size ORDER BY seconds, env) AS pos,
              min(seconds) OVER (PARTITION BY suite_id, size) AS best
    FROM v
)
SELECT suite_id, size, env, seconds, CAST(pos AS INTEGER) AS "rank",
       CASE WHEN best <> 0 THEN seconds / best END AS relative
FROM w
