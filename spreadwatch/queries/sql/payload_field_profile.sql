WITH documents_as_sent AS (
    SELECT *, TRY_CAST(payload AS JSON) AS doc FROM market_ticks_raw
), entries AS (
    SELECT source, fetched_at, entry.key AS field_name, entry.type AS kind
    FROM (FROM documents_as_sent WHERE json_type(doc) = 'OBJECT'), LATERAL json_each(doc) entry
    UNION ALL
    SELECT source, fetched_at, NULL, json_type(doc)
    FROM documents_as_sent WHERE json_type(doc) IS DISTINCT FROM 'OBJECT'
)
SELECT source, field_name,
       CASE WHEN kind IS NULL THEN 'invalid' WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(kind)
            ELSE 'number' END AS json_type,
       count(*) AS raw_rows, count(*) / any_value(total) AS share,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM entries JOIN (SELECT source, count(*) AS total FROM market_ticks_raw GROUP BY ALL) USING (source)
GROUP BY ALL
