-- uses: borough_summary, monthly_volume, weekday_daypart, enriched_requests
SELECT mart, total_requests,
       total_requests = (SELECT count(DISTINCT unique_key) FROM enriched_requests) AS matches
FROM (
    SELECT 'borough_summary' AS mart, CAST(sum(total_requests) AS BIGINT) AS total_requests FROM borough_summary
    UNION ALL
    SELECT 'monthly_volume', CAST(sum(total_requests) AS BIGINT) FROM monthly_volume
    UNION ALL
    SELECT 'weekday_daypart', CAST(sum(total_requests) AS BIGINT) FROM weekday_daypart
)
