SELECT * FROM run_log
WHERE name IN ('TASK_FLATTEN_MARKET_TICKS', 'TASK_DETECT_ARBITRAGE')
  AND scheduled_time >= (FROM clock) - INTERVAL 1 HOUR
