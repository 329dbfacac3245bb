SELECT * FROM service_requests
WHERE created_date > TIMESTAMP '2026-05-01 00:00:00' AND created_date <= TIMESTAMP '2026-06-01 00:00:00'
