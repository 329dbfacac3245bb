-- uses: staged_requests
SELECT period, open_data_channel_type, requests,
       requests / sum(requests) OVER (PARTITION BY period) AS share
FROM (
    SELECT CAST(date_trunc('month', created_date) AS DATE) AS period, open_data_channel_type, count(*) AS requests
    FROM staged_requests
    WHERE created_date IS NOT NULL
    GROUP BY 1, 2
)
