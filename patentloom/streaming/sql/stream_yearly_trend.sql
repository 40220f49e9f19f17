-- needs: patent_upsert
SELECT year, count(*) AS patent_count FROM patent_upsert GROUP BY ALL HAVING year IS NOT NULL
