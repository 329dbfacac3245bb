-- uses: borough_summary
SELECT CAST(count(DISTINCT borough) AS BIGINT) AS boroughs,
       CAST(sum(total_requests) AS BIGINT) AS total_requests
FROM borough_summary
