-- needs: clean_patents
SELECT coalesce(min(year::INT), 1976) AS min_year, coalesce(max(year::INT), 2024) AS max_year FROM clean_patents
