-- uses: enriched_requests
SELECT agency,
       count(DISTINCT unique_key) AS total_requests,
       CAST(sum(response_time) FILTER (WHERE is_response_time_valid) AS BIGINT) AS total_response_time,
       avg(response_time) FILTER (WHERE is_response_time_valid) AS avg_response_time,
       CAST(median(response_time) FILTER (WHERE is_response_time_valid) AS DOUBLE) AS median_response_time
FROM enriched_requests
GROUP BY agency
