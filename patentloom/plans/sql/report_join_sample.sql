-- needs: clean_patents, inventor_links, assignee_links, clean_inventors, clean_companies
SELECT patent_id, title, inventor_name, company_name
FROM clean_patents
LEFT JOIN (
    SELECT patent_id, rel_id, name AS inventor_name
    FROM inventor_links LEFT JOIN clean_inventors ON rel_id = inventor_id
) USING (patent_id)
LEFT JOIN (
    SELECT patent_id, company_id, name AS company_name
    FROM assignee_links LEFT JOIN clean_companies USING (company_id)
) USING (patent_id)
ORDER BY patent_id, rel_id, company_id, company_name LIMIT 100
