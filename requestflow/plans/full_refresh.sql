-- uses: merged_enriched
SELECT 'mart_geo_borough_overall' AS table_name,
       (SELECT count(DISTINCT borough) FROM merged_enriched WHERE borough != 'Unspecified') AS rows
UNION ALL SELECT 'mart_geo_borough_summary',
       (SELECT count(*) FROM (SELECT DISTINCT borough, complaint_type FROM merged_enriched))
UNION ALL SELECT 'mart_geo_community_board',
       (SELECT count(DISTINCT community_board) FROM merged_enriched
        WHERE community_board NOT LIKE '%Unspecified%'
          AND community_board NOT IN ('26 BRONX', '27 BRONX', '28 BRONX', '55 BROOKLYN', '56 BROOKLYN',
                                      '64 MANHATTAN', '80 QUEENS', '81 QUEENS', '82 QUEENS', '83 QUEENS',
                                      '84 QUEENS', '95 STATEN ISLAND'))
UNION ALL SELECT 'mart_time_monthly_volume',
       (SELECT count(*) FROM (SELECT DISTINCT date_trunc('month', created_date), complaint_type FROM merged_enriched))
UNION ALL SELECT 'mart_time_weekday_hour',
       (SELECT count(*) FROM (SELECT DISTINCT time_of_day, day_of_week, complaint_type FROM merged_enriched))
