SELECT count(*) AS batches,
       min(seconds) AS min_seconds, CAST(median(seconds) AS DOUBLE) AS median_seconds, max(seconds) AS max_seconds,
       min(records / seconds) AS min_rate, CAST(median(records / seconds) AS DOUBLE) AS median_rate,
       max(records / seconds) AS max_rate
FROM ingest_audit
WHERE status = 'success' AND seconds > 0
