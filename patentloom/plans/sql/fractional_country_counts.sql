-- needs: clean_patents, inventorships
SELECT country, count(DISTINCT patent_id) AS whole_count, sum(credit) AS fractional_count,
       100 * sum(credit) / (SELECT count(*) FROM clean_patents) AS share_percent
FROM (
    SELECT patent_id, coalesce(country, 'Unknown') AS country, 1 / count(*) OVER (PARTITION BY patent_id) AS credit
    FROM clean_patents LEFT JOIN inventorships USING (patent_id)
)
GROUP BY country
