-- needs: inventorships
SELECT country, count(*) AS num_prolific_inventors, sum(patents)::BIGINT AS total_patents_by_them
FROM (SELECT inventor_id, country, count(*) AS patents FROM inventorships GROUP BY ALL)
WHERE patents > 100
GROUP BY ALL
