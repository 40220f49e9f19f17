-- needs: dashboard_metrics, dashboard_top_inventors, dashboard_country_share, dashboard_yearly_trend
SELECT 'country' AS panel, country AS label, patents AS amount, share FROM dashboard_country_share
UNION ALL SELECT 'inventor', inventor_name, patent_count, NULL FROM dashboard_top_inventors
UNION ALL SELECT 'year', year, patent_count, NULL FROM dashboard_yearly_trend
UNION ALL SELECT 'metric', 'Total Patents', total_patents, NULL FROM dashboard_metrics
UNION ALL SELECT 'metric', 'Unique Inventors', unique_inventors, NULL FROM dashboard_metrics
UNION ALL SELECT 'metric', 'Unique Companies', unique_companies, NULL FROM dashboard_metrics
