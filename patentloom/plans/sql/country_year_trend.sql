-- needs: inventorships, yearly_trend
WITH counted AS (
    SELECT country, year, count(DISTINCT patent_id) AS patents
    FROM inventorships WHERE country != 'Unknown' GROUP BY ALL
)
SELECT this.country, this.year, this.patents AS patent_count,
       100 * this.patents / everywhere.patent_count AS share_percent,
       this.patents - coalesce(earlier.patents, 0) AS yearly_change,
       rank() OVER (PARTITION BY this.year ORDER BY this.patents DESC) AS year_rank
FROM counted AS this
JOIN yearly_trend AS everywhere USING (year)
LEFT JOIN counted AS earlier ON earlier.country = this.country AND earlier.year::INT = this.year::INT - 1
