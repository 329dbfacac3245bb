-- uses: enriched_requests
WITH valid AS (
    SELECT *, ln(1 + response_time) AS y FROM enriched_requests WHERE is_response_time_valid
), factors AS (
    SELECT unnest(['agency', 'complaint_type', 'borough', 'community_board', 'open_data_channel_type', 'day_of_week',
                   'time_of_day', 'month']) AS factor,
           unnest([agency, complaint_type, borough, community_board, open_data_channel_type, day_of_week,
                   time_of_day, CAST(month(created_date) AS VARCHAR)]) AS value,
           y
    FROM valid
), means AS (
    SELECT factor, value, count(*) AS n, avg(y) AS mean FROM factors GROUP BY factor, value
)
SELECT factor, count(*) AS groups,
       sum(n * (mean - (SELECT avg(y) FROM valid)) ^ 2) / (SELECT nullif(var_pop(y) * count(*), 0) FROM valid) AS explained_share
FROM means
GROUP BY factor
