-- uses: enriched_requests
SELECT borough,
       count(DISTINCT unique_key) AS total_requests,
       avg(response_time) FILTER (WHERE is_response_time_valid) AS avg_response_time,
       CAST(median(response_time) FILTER (WHERE is_response_time_valid) AS DOUBLE) AS median_response_time
FROM enriched_requests
WHERE borough != 'Unspecified'
GROUP BY borough
