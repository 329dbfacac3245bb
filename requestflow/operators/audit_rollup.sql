SELECT status, count(*) AS batches, CAST(sum(records) AS BIGINT) AS records,
       CAST(sum(seconds) AS DOUBLE) AS seconds,
       CASE WHEN sum(seconds) != 0 THEN sum(records) / sum(seconds) END AS rows_per_second
FROM ingest_audit
GROUP BY status
