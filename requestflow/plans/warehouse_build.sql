-- uses: check_summary
SELECT * FROM check_summary
