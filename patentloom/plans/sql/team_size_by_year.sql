-- needs: inventorships
SELECT year, count(*) AS patents, avg(size) AS mean_size, median(size) AS median_size, max(size) AS max_size,
       count(*) FILTER (countries > 1) AS international_patents
FROM (
    SELECT patent_id, year, count(*) AS size, count(DISTINCT nullif(country, 'Unknown')) AS countries
    FROM inventorships WHERE year IS NOT NULL GROUP BY ALL
)
GROUP BY year
