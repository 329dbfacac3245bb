-- uses: borough_summary
SELECT borough,
       CAST(rank() OVER (PARTITION BY borough
                         ORDER BY median_response_time ASC NULLS LAST, complaint_type ASC NULLS LAST) AS INTEGER) AS rank,
       complaint_type, total_requests, avg_response_time, median_response_time
FROM borough_summary
WHERE borough != 'Unspecified'
ORDER BY borough, rank, complaint_type
