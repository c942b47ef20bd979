WITH last_save AS (SELECT suite_id, max(saved_at) AS saved_at FROM bench_timings GROUP BY suite_id),
r AS (SELECT b.* FROM bench_timings b JOIN last_save USING (suite_id, saved_at)),
n AS (SELECT suite_id, CAST(count(DISTINCT size) AS INTEGER) AS sizes_done FROM r GROUP BY suite_id)
SELECT r.suite_id, upper(trim(r.env)) AS env, r.size, r.seconds, r.saved_at, n.sizes_done
FROM r JOIN n USING (suite_id)
