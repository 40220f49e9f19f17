-- needs: inventorships
WITH present AS (
    SELECT *, count(*) OVER (PARTITION BY country) AS patents
    FROM (SELECT DISTINCT patent_id, country FROM inventorships WHERE country != 'Unknown')
)
SELECT a.country AS country_a, b.country AS country_b, count(*) AS joint_patents,
       count(*) / (a.patents + b.patents - count(*)) AS overlap
FROM present AS a JOIN present AS b ON a.patent_id = b.patent_id AND a.country < b.country
GROUP BY a.country, b.country, a.patents, b.patents
