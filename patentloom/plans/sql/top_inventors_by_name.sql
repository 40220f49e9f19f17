-- needs: inventor_ranking
SELECT inventor_name, patent_count FROM inventor_ranking ORDER BY rank, inventor_name LIMIT 10
