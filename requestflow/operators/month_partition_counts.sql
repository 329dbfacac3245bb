SELECT created_year, created_month, count(*) AS rows, count(DISTINCT unique_key) AS keys,
       min(created_date) AS first_created, max(created_date) AS last_created
FROM service_requests
GROUP BY created_year, created_month
