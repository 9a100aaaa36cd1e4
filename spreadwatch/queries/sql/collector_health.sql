SELECT source, date_trunc('hour', fetched_at) AS hour_start, count(DISTINCT poll_id) AS polls,
       count(DISTINCT poll_id) FILTER (effect = 'aborted') AS aborted_polls, count(*) AS calls,
       count(reason) AS failed_calls, count(*) FILTER (status = 429) AS throttled_calls,
       coalesce(sum(len(records)) FILTER (reason IS NULL), 0)::BIGINT AS records_received
FROM judged_responses GROUP BY ALL
