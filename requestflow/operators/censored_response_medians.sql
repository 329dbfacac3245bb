-- uses: enriched_requests
WITH loads AS (
    SELECT CAST(CAST(batch_start AS DATE) AS TIMESTAMP) AS lo, CAST(CAST(batch_end AS DATE) AS TIMESTAMP) AS hi,
           max(run_at) AT TIME ZONE 'UTC' AS run_at
    FROM ingest_audit WHERE status = 'success' GROUP BY ALL
), open_days AS (
    SELECT created_date, max(run_at) AS last_seen
    FROM (SELECT DISTINCT created_date FROM enriched_requests WHERE closed_date IS NULL) JOIN loads ON created_date > lo AND created_date <= hi
    GROUP BY created_date
), lasted AS (
    SELECT created_date, complaint_type, true AS is_closed, response_time AS minutes FROM enriched_requests WHERE is_response_time_valid
    UNION ALL
    SELECT created_date, complaint_type, false, date_diff('minute', created_date, last_seen)
    FROM enriched_requests JOIN open_days USING (created_date) WHERE closed_date IS NULL
), times AS (
    SELECT CAST(date_trunc('month', created_date) AS DATE) AS period, complaint_type, minutes,
           count(*) FILTER (is_closed) AS closed, count(*) FILTER (NOT is_closed) AS still_open
    FROM lasted GROUP BY ALL
), risks AS (
    SELECT *, sum(closed + still_open) OVER (PARTITION BY period, complaint_type ORDER BY minutes DESC) AS followed FROM times
), curve AS (
    SELECT *, product(1 - closed / followed) OVER (PARTITION BY period, complaint_type ORDER BY minutes) AS open_share FROM risks
)
SELECT period, complaint_type, CAST(sum(closed) AS BIGINT) AS closed_requests, CAST(sum(still_open) AS BIGINT) AS open_requests,
       min(minutes) FILTER (closed > 0 AND open_share <= 0.5 + 1e-9) AS median_response_time
FROM curve GROUP BY ALL
