-- uses: monthly_volume
WITH months AS (
    SELECT CAST(unnest(generate_series(min(period), max(period) - INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS period
    FROM monthly_volume
), types AS (
    SELECT DISTINCT complaint_type FROM monthly_volume WHERE period IN (SELECT period FROM months)
), volume AS (
    SELECT t.complaint_type, m.period, coalesce(v.total_requests, 0) AS total_requests,
           coalesce(v.total_requests, 0) / day(last_day(m.period)) AS daily_requests
    FROM types t CROSS JOIN months m
    LEFT JOIN monthly_volume v ON v.complaint_type IS NOT DISTINCT FROM t.complaint_type AND v.period = m.period
), trends AS (
    SELECT a.*, CASE WHEN count(*) = 13 THEN
               sum(b.daily_requests * CASE WHEN abs(date_diff('month', a.period, b.period)) = 6 THEN 0.5 ELSE 1 END) / 12 END AS trend
    FROM volume a JOIN volume b ON a.complaint_type IS NOT DISTINCT FROM b.complaint_type
         AND abs(date_diff('month', a.period, b.period)) <= 6
    GROUP BY ALL
), usual AS (
    SELECT complaint_type, month(period) AS m, avg(daily_requests / trend) AS usual
    FROM trends WHERE trend > 0 GROUP BY ALL
), years AS (
    SELECT complaint_type, avg(usual) AS mean FROM usual GROUP BY complaint_type HAVING count(*) = 12 AND avg(usual) > 0
)
SELECT t.*, u.usual / y.mean AS seasonal_index
FROM trends t
LEFT JOIN usual u ON u.complaint_type IS NOT DISTINCT FROM t.complaint_type AND u.m = month(t.period)
LEFT JOIN years y ON y.complaint_type IS NOT DISTINCT FROM t.complaint_type
