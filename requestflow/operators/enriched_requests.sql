-- uses: staged_requests
SELECT *,
       date_diff('minute', created_date, closed_date) AS response_time,
       CASE WHEN closed_date IS NULL THEN false ELSE closed_date >= created_date END AS is_response_time_valid,
       dayname(created_date) AS day_of_week,
       CASE WHEN hour(created_date) BETWEEN 5 AND 11 THEN 'Morning'
            WHEN hour(created_date) BETWEEN 12 AND 16 THEN 'Afternoon'
            WHEN hour(created_date) BETWEEN 17 AND 20 THEN 'Evening'
            ELSE 'Night' END AS time_of_day,
       dayofweek(created_date) IN (0, 6) AS is_weekend
FROM staged_requests
