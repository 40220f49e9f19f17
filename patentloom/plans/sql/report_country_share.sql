-- Halves go to even; scaling before the division keeps an exact half exact.
-- needs: inventor_links, clean_inventors, clean_patents
SELECT country, patent_count,
       round_even(10000 * patent_count / (SELECT count(*) FROM clean_patents), 0) / 100 AS share_percent,
       printf('%.1f%%', round_even(1000 * patent_count / sum(patent_count) OVER (), 0) / 10) AS pie_label
FROM (
    SELECT country, count(DISTINCT patent_id) AS patent_count
    FROM inventor_links JOIN clean_inventors ON rel_id = inventor_id
    WHERE country != 'Unknown' GROUP BY ALL ORDER BY patent_count DESC, country LIMIT 10
)
