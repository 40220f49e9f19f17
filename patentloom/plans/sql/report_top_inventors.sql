-- needs: inventor_links, clean_inventors
SELECT name AS inventor_name, patent_count, row_number() OVER (ORDER BY patent_count DESC, rel_id) AS rank
FROM (SELECT rel_id, count(DISTINCT patent_id) AS patent_count FROM inventor_links GROUP BY ALL)
LEFT JOIN clean_inventors ON rel_id = inventor_id
QUALIFY rank <= 10
