-- uses: borough_summary
SELECT 'borough_summary' AS table_name, count(*) AS rows FROM borough_summary
