-- uses: borough_overall, borough_summary, community_board_summary, monthly_volume, weekday_daypart, check_summary
SELECT * FROM (
SELECT 'mart_geo_borough_overall' AS table_name, count(*) AS rows FROM borough_overall
UNION ALL SELECT 'mart_geo_borough_summary', count(*) FROM borough_summary
UNION ALL SELECT 'mart_geo_community_board', count(*) FROM community_board_summary
UNION ALL SELECT 'mart_time_monthly_volume', count(*) FROM monthly_volume
UNION ALL SELECT 'mart_time_weekday_hour', count(*) FROM weekday_daypart
)
WHERE NOT EXISTS (SELECT 1 FROM check_summary WHERE status = 'error')
