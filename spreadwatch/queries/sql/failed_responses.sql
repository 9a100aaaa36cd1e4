SELECT response_id, poll_id, source, product_id, fetched_at, status, reason, effect
FROM judged_responses WHERE reason IS NOT NULL
