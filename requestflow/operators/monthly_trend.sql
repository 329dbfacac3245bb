-- uses: monthly_volume
SELECT period, CAST(sum(total_requests) AS BIGINT) AS total_requests
FROM monthly_volume
GROUP BY period
ORDER BY period ASC NULLS LAST
