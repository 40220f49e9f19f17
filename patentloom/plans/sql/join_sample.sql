-- needs: relationships_view, clean_patents, clean_inventors, clean_companies
SELECT patent_id, title, clean_inventors.name AS inventor_name, clean_companies.name AS company_name
FROM relationships_view
JOIN clean_patents USING (patent_id) JOIN clean_inventors USING (inventor_id) JOIN clean_companies USING (company_id)
ORDER BY patent_id, inventor_id, company_id, company_name LIMIT 100
