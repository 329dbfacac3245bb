-- uses: page_records
SELECT unique_key, min(created_date) AS created_date, min(fetched_at) AS first_fetched_at
FROM page_records
WHERE unique_key IS NOT NULL
  AND created_date < CAST((SELECT last_created_date FROM load_checkpoints ORDER BY saved_at DESC LIMIT 1)
                          + INTERVAL 1 DAY AS TIMESTAMP)
  AND unique_key NOT IN (SELECT unique_key FROM service_requests WHERE unique_key IS NOT NULL)
GROUP BY unique_key
