-- The distinct links of identified inventors, with the inventor's and the patent's attributes.
-- needs: inventor_links, clean_inventors, clean_patents
SELECT DISTINCT patent_id, inventor_id, name, country, filing_date, year
FROM inventor_links JOIN clean_inventors ON rel_id = inventor_id JOIN clean_patents USING (patent_id)
WHERE rel_id != 'UNKNOWN'
