WITH bounds AS (
    SELECT CAST((SELECT last_created_date FROM load_checkpoints ORDER BY saved_at DESC LIMIT 1) AS TIMESTAMP) AS s,
           TIMESTAMP '2026-08-05 09:00:00' AS u
)
SELECT CAST(row_number() OVER (ORDER BY window_start) AS INTEGER) AS window_no, window_start, window_end
FROM (
    SELECT p AS window_start, lead(p) OVER (ORDER BY p) AS window_end
    FROM (
        SELECT DISTINCT p FROM (
            SELECT CAST(s AS TIMESTAMP) AS p FROM bounds
            UNION ALL SELECT u FROM bounds
            UNION ALL
            SELECT CAST(m AS TIMESTAMP)
            FROM bounds, generate_series(date_trunc('month', s) + INTERVAL 1 MONTH, u, INTERVAL 1 MONTH) AS g(m)
            WHERE CAST(m AS TIMESTAMP) > CAST(s AS TIMESTAMP) AND CAST(m AS TIMESTAMP) < u
        )
    )
)
WHERE window_end IS NOT NULL AND (SELECT CAST(s AS TIMESTAMP) < u FROM bounds)
