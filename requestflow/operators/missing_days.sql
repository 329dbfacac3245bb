SELECT CAST(d AS DATE) AS day
FROM (SELECT min(CAST(created_date AS DATE)) AS lo, max(CAST(created_date AS DATE)) AS hi FROM service_requests) s,
     generate_series(CAST(s.lo AS TIMESTAMP), CAST(s.hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
WHERE s.lo IS NOT NULL
  AND CAST(d AS DATE) NOT IN (SELECT DISTINCT CAST(created_date AS DATE) FROM service_requests
                              WHERE created_date IS NOT NULL)
