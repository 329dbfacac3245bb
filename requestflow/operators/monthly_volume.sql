-- uses: enriched_requests
SELECT monthname(created_date) AS month_name,
       CAST(month(created_date) AS BIGINT) AS month_number,
       CAST(year(created_date) AS BIGINT) AS year,
       make_date(year(created_date), month(created_date), 1) AS period,
       complaint_type,
       count(DISTINCT unique_key) AS total_requests,
       CAST(sum(response_time) FILTER (WHERE is_response_time_valid) AS BIGINT) AS total_response_time,
       avg(response_time) FILTER (WHERE is_response_time_valid) AS avg_response_time,
       CAST(median(response_time) FILTER (WHERE is_response_time_valid) AS DOUBLE) AS median_response_time
FROM enriched_requests
GROUP BY 1, 2, 3, 4, 5
