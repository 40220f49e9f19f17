-- needs: clean_patents, inventor_links, assignee_links, clean_inventors, clean_companies
WITH staff AS (SELECT * FROM inventor_links LEFT JOIN clean_inventors ON rel_id = inventor_id),
owners AS (SELECT * FROM assignee_links LEFT JOIN clean_companies USING (company_id))
SELECT patent_id, title, year, coalesce(staff.name, 'Unknown Inventor') AS inventor_name,
       coalesce(owners.name, 'Unknown Assignee') AS company_name, coalesce(country, 'Unknown') AS country
FROM clean_patents LEFT JOIN staff USING (patent_id) LEFT JOIN owners USING (patent_id)
WHERE year IS NOT NULL
