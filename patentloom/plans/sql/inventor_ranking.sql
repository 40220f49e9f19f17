-- needs: inventorships
SELECT *, rank() OVER (ORDER BY patent_count DESC) AS rank
FROM (SELECT name AS inventor_name, count(DISTINCT patent_id) AS patent_count FROM inventorships GROUP BY ALL)
