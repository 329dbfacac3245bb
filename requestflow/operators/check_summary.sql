-- uses: staged_requests, enriched_requests
SELECT "check", layer, severity, failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM (
    SELECT 1 AS ord, 'raw_not_null_unique_key' AS "check", 'raw' AS layer, 'error' AS severity,
           (SELECT count(*) FROM service_requests WHERE unique_key IS NULL) AS failures
    UNION ALL SELECT 2, 'raw_not_null_created_date', 'raw', 'error',
           (SELECT count(*) FROM service_requests WHERE created_date IS NULL)
    UNION ALL SELECT 3, 'raw_unique_key', 'raw', 'warn',
           (SELECT count(*) FROM (SELECT unique_key FROM service_requests WHERE unique_key IS NOT NULL
                                  GROUP BY unique_key HAVING count(*) > 1))
    UNION ALL SELECT 4, 'staged_unique_key', 'staged', 'error',
           (SELECT count(*) FROM (SELECT unique_key FROM staged_requests WHERE unique_key IS NOT NULL
                                  GROUP BY unique_key HAVING count(*) > 1))
    UNION ALL SELECT 5, 'staged_not_null_unique_key', 'staged', 'error',
           (SELECT count(*) FROM staged_requests WHERE unique_key IS NULL)
    UNION ALL SELECT 6, 'staged_not_null_created_date', 'staged', 'error',
           (SELECT count(*) FROM staged_requests WHERE created_date IS NULL)
    UNION ALL SELECT 7, 'borough_accepted_values', 'staged', 'warn',
           (SELECT count(DISTINCT borough) FROM staged_requests
            WHERE borough NOT IN ('BRONX', 'BROOKLYN', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND'))
    UNION ALL SELECT 8, 'status_accepted_values', 'staged', 'warn',
           (SELECT count(DISTINCT status) FROM staged_requests
            WHERE status NOT IN ('Open', 'Closed', 'Pending', 'Assigned', 'Canceled'))
    UNION ALL SELECT 9, 'closed_before_created', 'staged', 'warn',
           (SELECT count(*) FROM staged_requests WHERE closed_date < created_date)
    UNION ALL SELECT 10, 'valid_flag_consistency', 'enriched', 'error',
           (SELECT count(*) FROM enriched_requests WHERE is_response_time_valid AND response_time < 0)
)
ORDER BY ord
