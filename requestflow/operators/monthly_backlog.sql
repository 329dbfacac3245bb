-- uses: enriched_requests
SELECT CAST(m AS DATE) AS period,
       (SELECT count(*) FROM enriched_requests e
        WHERE e.created_date IS NOT NULL AND date_trunc('month', e.created_date) = m) AS opened,
       (SELECT count(*) FROM enriched_requests e
        WHERE e.created_date IS NOT NULL AND e.closed_date IS NOT NULL
          AND date_trunc('month', greatest(e.created_date, e.closed_date)) = m) AS closed,
       (SELECT count(*) FROM enriched_requests e
        WHERE e.created_date IS NOT NULL AND e.created_date < m + INTERVAL 1 MONTH
          AND (e.closed_date IS NULL OR greatest(e.created_date, e.closed_date) >= m + INTERVAL 1 MONTH)) AS open_at_month_end
FROM (
    SELECT unnest(generate_series(min(p), max(p), INTERVAL 1 MONTH)) AS m
    FROM (
        SELECT date_trunc('month', created_date) AS p FROM enriched_requests WHERE created_date IS NOT NULL
        UNION ALL
        SELECT date_trunc('month', greatest(created_date, closed_date)) FROM enriched_requests
        WHERE created_date IS NOT NULL AND closed_date IS NOT NULL
    )
)
ORDER BY period
