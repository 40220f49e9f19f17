-- needs: holdings, inventorships
WITH main AS (
    SELECT company_id, first(country ORDER BY staff DESC, country) AS main_country
    FROM (
        SELECT company_id, country, count(DISTINCT inventor_id) AS staff
        FROM holdings JOIN inventorships USING (patent_id) WHERE country != 'Unknown' GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT company_id, count(DISTINCT patent_id) AS patent_count, count(DISTINCT patent_id) FILTER (owners > 1) AS co_owned,
       count(DISTINCT inventor_id) AS inventor_count, count(DISTINCT nullif(country, 'Unknown')) AS country_count,
       main_country, min(held.year) AS first_year, max(held.year) AS last_year
FROM (SELECT *, count(*) OVER (PARTITION BY patent_id) AS owners FROM holdings) AS held
LEFT JOIN inventorships USING (patent_id) LEFT JOIN main USING (company_id)
GROUP BY ALL
