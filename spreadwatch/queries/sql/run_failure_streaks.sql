WITH runs AS (
    SELECT name, scheduled_time, max(state) = 'SUCCEEDED' AS succeeded
    FROM run_log WHERE state IN ('FAILED', 'SUCCEEDED') GROUP BY ALL
), numbered AS (
    SELECT *, sum(succeeded::INT) OVER in_order AS streak, lead(scheduled_time) OVER in_order AS next_run
    FROM runs WINDOW in_order AS (PARTITION BY name ORDER BY scheduled_time)
)
SELECT name, min(scheduled_time) AS first_failed_at, max(scheduled_time) AS last_failed_at,
       count(*) AS failed_runs, last(next_run ORDER BY scheduled_time) AS recovered_at
FROM numbered WHERE NOT succeeded GROUP BY name, streak
