-- needs: clean_patents
SELECT patent_id, coalesce(title, 'Unknown') AS title, filing_date::DATE AS filing_date, abstract, year::INT AS year
FROM clean_patents
