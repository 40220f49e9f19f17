-- needs: clean_patents, inventor_links, holdings
SELECT year, count(*) AS patent_count, count(*) FILTER (patent_id IN (SELECT patent_id FROM holdings)) AS owned_count
FROM clean_patents SEMI JOIN inventor_links USING (patent_id)
WHERE year IS NOT NULL
GROUP BY year
