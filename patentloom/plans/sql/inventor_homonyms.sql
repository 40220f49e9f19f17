-- needs: inventorships
SELECT name AS inventor_name, count(DISTINCT inventor_id) AS id_count, count(DISTINCT patent_id) AS merged_patents,
       max(own) AS largest_single
FROM (SELECT *, count(*) OVER (PARTITION BY inventor_id) AS own FROM inventorships)
GROUP BY ALL
HAVING id_count > 1
