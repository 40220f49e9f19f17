-- needs: inventorships, inventor_links
WITH solo AS (SELECT patent_id FROM inventor_links GROUP BY ALL HAVING count(DISTINCT rel_id) = 1),
runs AS (
    SELECT inventor_id, run, count(*) AS years
    FROM (
        SELECT inventor_id, year::INT - row_number() OVER (PARTITION BY inventor_id ORDER BY year) AS run
        FROM (SELECT DISTINCT inventor_id, year FROM inventorships WHERE year IS NOT NULL)
    )
    GROUP BY ALL
)
SELECT inventor_id, count(*) AS patent_count,
       count(*) FILTER (patent_id IN (SELECT patent_id FROM solo)) AS solo_patents,
       min(filing_date) AS first_date, max(filing_date) AS last_date, count(DISTINCT year)::INT AS active_years,
       coalesce(max(longest), 0)::INT AS longest_run
FROM inventorships LEFT JOIN (SELECT inventor_id, max(years) AS longest FROM runs GROUP BY ALL) USING (inventor_id)
GROUP BY inventor_id
