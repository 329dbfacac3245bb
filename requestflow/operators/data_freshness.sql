SELECT latest, age_hours,
       CASE WHEN age_hours IS NULL THEN 'error' WHEN age_hours <= 30 THEN 'pass'
            WHEN age_hours <= 48 THEN 'warn' ELSE 'error' END AS status
FROM (
    SELECT max(created_date) AS latest,
           date_diff('microsecond', max(created_date), TIMESTAMP '2026-06-08 09:00:00') / 3600000000.0 AS age_hours
    FROM service_requests
)
