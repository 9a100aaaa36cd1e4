WITH delays AS (
    SELECT base_symbol, epoch_us(greatest(inserted_at_a, inserted_at_b))
                        - epoch_us(least(event_ts_a, event_ts_b)) AS micros
    FROM pairs
    WHERE gap * 2000 >= lower_units AND inserted_at_a IS NOT NULL AND inserted_at_b IS NOT NULL
)
SELECT base_symbol, count(*) AS qualifying_pairs,
       count(*) FILTER (micros > 3600000000) AS missed_pairs,
       ceil(max(micros) / 1000000)::BIGINT AS needed_lookback_seconds
FROM delays GROUP BY base_symbol
