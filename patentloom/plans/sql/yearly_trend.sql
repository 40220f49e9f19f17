-- needs: clean_patents
SELECT year, count(*) AS patent_count FROM clean_patents GROUP BY ALL HAVING year IS NOT NULL
