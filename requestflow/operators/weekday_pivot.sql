-- uses: weekday_daypart
SELECT day_of_week,
       CAST(CASE day_of_week WHEN 'Monday' THEN 1 WHEN 'Tuesday' THEN 2 WHEN 'Wednesday' THEN 3
            WHEN 'Thursday' THEN 4 WHEN 'Friday' THEN 5 WHEN 'Saturday' THEN 6 ELSE 7 END AS INTEGER) AS day_sort,
       CAST(sum(CASE WHEN time_of_day = 'Morning' THEN total_requests END) AS BIGINT) AS morning,
       CAST(sum(CASE WHEN time_of_day = 'Afternoon' THEN total_requests END) AS BIGINT) AS afternoon,
       CAST(sum(CASE WHEN time_of_day = 'Evening' THEN total_requests END) AS BIGINT) AS evening,
       CAST(sum(CASE WHEN time_of_day = 'Night' THEN total_requests END) AS BIGINT) AS night
FROM weekday_daypart
GROUP BY day_of_week
ORDER BY day_sort, day_of_week
