-- The distinct links of identified companies, with the patent's date.
-- needs: assignee_links, clean_patents
SELECT DISTINCT patent_id, company_id, filing_date, year
FROM assignee_links JOIN clean_patents USING (patent_id)
WHERE company_id != 'UNKNOWN'
