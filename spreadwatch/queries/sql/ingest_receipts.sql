SELECT source, poll_id, bool_and(effect IS DISTINCT FROM 'aborted') AS succeeded,
       CASE WHEN succeeded THEN coalesce(sum(len(records)) FILTER (reason IS NULL), 0)
            ELSE 0 END::BIGINT AS records_written,
       count(*) FILTER (effect = 'skipped') AS skipped_responses,
       CASE WHEN succeeded THEN
           'raw/' || source || strftime(max(fetched_at), '/year=%Y/month=%m/day=%d/hour=%H/')
           || source || strftime(max(fetched_at), '_%Y%m%d_%H%M%S.jsonl') END AS location
FROM judged_responses GROUP BY source, poll_id
