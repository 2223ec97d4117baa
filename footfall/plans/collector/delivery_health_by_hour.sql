WITH waits AS (
    SELECT sent_at, error_text IS NULL AS succeeded, epoch_us(finished_at) - epoch_us(sent_at) AS us
    FROM (SELECT DISTINCT * FROM send_receipts)
)
SELECT
    date_trunc('hour', sent_at) AS hour_start,
    count(*) AS attempts,
    100.0 * count_if(succeeded)::DOUBLE / count(*) AS success_pct,
    avg(us) / 1000 AS mean_ms,
    max(us) / 1000 AS max_ms,
    count_if(succeeded) / 3600 AS events_per_second,
    success_pct >= 95 AND mean_ms <= 1000 AS healthy
FROM waits
GROUP BY hour_start
