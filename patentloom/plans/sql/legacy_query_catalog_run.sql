-- needs: legacy_league_tables, yearly_trend
WITH shown AS (SELECT * FROM legacy_league_tables WHERE place <= 10),
prolific AS (
    SELECT inventor_id, count(DISTINCT patent_id) AS patents
    FROM legacy_links_from_files WHERE inventor_id != 'UNKNOWN' GROUP BY ALL HAVING patents > 100
)
SELECT 'join_sample' AS query_name, least(count(*), 100) AS row_count, NULL::BIGINT AS count_sum
FROM legacy_links_from_files
JOIN legacy_clean_inventors USING (inventor_id) JOIN legacy_clean_companies USING (company_id)
UNION ALL SELECT 'top_inventors_by_name', count(*), sum(patents)::BIGINT FROM shown WHERE kind = 'inventor'
UNION ALL SELECT 'top_companies_by_name', count(*), sum(patents)::BIGINT FROM shown WHERE kind = 'company'
UNION ALL SELECT 'country_share', count(*), sum(patents)::BIGINT FROM shown WHERE kind = 'country'
UNION ALL SELECT 'yearly_trend', count(*), sum(patent_count)::BIGINT FROM yearly_trend
UNION ALL SELECT 'inventor_ranking', count(*), sum(patents)::BIGINT FROM legacy_league_tables WHERE kind = 'inventor'
UNION ALL SELECT 'prolific_by_country', count(DISTINCT country), sum(patents)::BIGINT
FROM prolific JOIN (SELECT DISTINCT inventor_id, country FROM legacy_clean_inventors) USING (inventor_id)
