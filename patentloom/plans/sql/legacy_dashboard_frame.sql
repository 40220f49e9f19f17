-- needs: legacy_links_from_files, legacy_clean_patents, legacy_clean_inventors, legacy_clean_companies
SELECT patent_id, title, filing_date, abstract, year, legacy_clean_inventors.name AS inventor_name,
       legacy_clean_companies.name AS company_name, country
FROM legacy_links_from_files
JOIN legacy_clean_patents USING (patent_id)
JOIN legacy_clean_inventors USING (inventor_id)
JOIN legacy_clean_companies USING (company_id)
WHERE year BETWEEN 1976 AND 2024
