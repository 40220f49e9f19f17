-- Hundredths of a percent are rounded half up in whole numbers.
-- needs: inventorships, clean_patents
SELECT country, patent_count, ((20000 * patent_count + total) // (2 * total)) / 100 AS share_percent
FROM (
    SELECT country, count(DISTINCT patent_id) AS patent_count, (SELECT count(*) FROM clean_patents) AS total
    FROM inventorships WHERE country != 'Unknown' GROUP BY country
)
ORDER BY patent_count DESC, country LIMIT 10
