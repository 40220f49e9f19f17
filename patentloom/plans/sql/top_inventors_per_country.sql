-- needs: inventorships
SELECT country, (row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, inventor_id))::INT AS position,
       inventor_id, name AS inventor_name, count(*) AS patent_count
FROM inventorships
WHERE country != 'Unknown'
GROUP BY country, inventor_id, name
QUALIFY position <= 10
