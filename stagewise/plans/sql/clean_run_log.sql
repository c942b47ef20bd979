SELECT DISTINCT ON (run_id)
       run_id, suite_id, replace(upper(trim(env)), '-', '_') AS env, size, lower(trim(state)) AS state,
       started_at, ended_at, elapsed_ms, results.return_code AS return_code,
       CAST(length(results.stdout) AS INTEGER) AS stdout_chars, results.stderr IS NOT NULL AS has_stderr
FROM run_log
