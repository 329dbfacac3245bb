-- uses: merged_enriched
SELECT mart,
       CASE WHEN mart IN ('borough_overall', 'borough_summary') THEN borough END AS borough,
       CASE WHEN mart IN ('borough_summary', 'monthly_volume', 'weekday_daypart') THEN complaint_type END AS complaint_type,
       CASE WHEN mart = 'community_board_summary' THEN community_board END AS community_board,
       CASE WHEN mart = 'monthly_volume' THEN CAST(date_trunc('month', created_date) AS DATE) END AS period,
       CASE WHEN mart = 'weekday_daypart' THEN time_of_day END AS time_of_day,
       CASE WHEN mart = 'weekday_daypart' THEN day_of_week END AS day_of_week,
       count(DISTINCT unique_key) AS total_requests,
       CASE WHEN mart <> 'borough_overall'
            THEN CAST(sum(response_time) FILTER (WHERE is_response_time_valid) AS BIGINT) END AS total_response_time,
       avg(response_time) FILTER (WHERE is_response_time_valid) AS avg_response_time,
       CAST(median(response_time) FILTER (WHERE is_response_time_valid) AS DOUBLE) AS median_response_time
FROM merged_enriched,
     (VALUES ('borough_overall'), ('borough_summary'), ('community_board_summary'), ('monthly_volume'),
             ('weekday_daypart')) AS marts(mart)
WHERE CASE mart
          WHEN 'borough_overall' THEN borough <> 'Unspecified'
          WHEN 'community_board_summary' THEN community_board NOT LIKE '%Unspecified%'
              AND community_board NOT IN ('26 BRONX', '27 BRONX', '28 BRONX', '55 BROOKLYN', '56 BROOKLYN',
                                          '64 MANHATTAN', '80 QUEENS', '81 QUEENS', '82 QUEENS', '83 QUEENS',
                                          '84 QUEENS', '95 STATEN ISLAND')
          ELSE true END
GROUP BY 1, 2, 3, 4, 5, 6, 7
