-- uses: latest_per_key
WITH days AS (
    SELECT CAST(unnest(generate_series(min(CAST(created_date AS DATE)), max(CAST(created_date AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day
    FROM latest_per_key
), counts AS (
    SELECT d.day, count(l.unique_key) AS requests
    FROM days d LEFT JOIN latest_per_key l ON CAST(l.created_date AS DATE) = d.day
    GROUP BY d.day
), compared AS (
    SELECT a.day, a.requests, median(b.requests) AS expected
    FROM counts a LEFT JOIN counts b ON abs(a.day - b.day) IN (7, 14, 21, 28)
    GROUP BY ALL
)
SELECT *, coalesce(requests <= CAST(0.6 AS DOUBLE) * expected AND expected - requests > 3 * sqrt(expected), false) AS is_partial
FROM compared
