-- needs: top_inventors_by_name, top_companies_by_name, country_share, yearly_trend, join_sample
-- needs: prolific_by_country, inventor_ranking
SELECT 'join_sample' AS query_name, count(*) AS row_count, NULL::BIGINT AS count_sum FROM join_sample
UNION ALL SELECT 'top_inventors_by_name', count(*), sum(patent_count)::BIGINT FROM top_inventors_by_name
UNION ALL SELECT 'top_companies_by_name', count(*), sum(patent_count)::BIGINT FROM top_companies_by_name
UNION ALL SELECT 'country_share', count(*), sum(patent_count)::BIGINT FROM country_share
UNION ALL SELECT 'yearly_trend', count(*), sum(patent_count)::BIGINT FROM yearly_trend
UNION ALL SELECT 'prolific_by_country', count(*), sum(total_patents_by_them)::BIGINT FROM prolific_by_country
UNION ALL SELECT 'inventor_ranking', count(*), sum(patent_count)::BIGINT FROM inventor_ranking
