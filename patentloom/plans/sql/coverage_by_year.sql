-- needs: clean_patents, inventorships, holdings
SELECT year, count(*) AS patents, count(title) AS with_title,
       count(*) FILTER (abstract != 'No abstract available') AS with_abstract,
       count(*) FILTER (patent_id IN (SELECT patent_id FROM inventorships)) AS with_inventor,
       count(*) FILTER (patent_id IN (SELECT patent_id FROM inventorships WHERE country != 'Unknown')) AS with_country,
       count(*) FILTER (patent_id IN (SELECT patent_id FROM holdings)) AS with_company
FROM clean_patents
GROUP BY year
