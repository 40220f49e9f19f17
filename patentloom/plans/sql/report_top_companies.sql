-- needs: assignee_links, clean_companies
SELECT name AS company_name, patent_count, row_number() OVER (ORDER BY patent_count DESC, company_id, name) AS position
FROM (
    SELECT company_id, count(DISTINCT patent_id) AS patent_count
    FROM assignee_links GROUP BY ALL ORDER BY patent_count DESC, company_id LIMIT 10
)
LEFT JOIN clean_companies USING (company_id)
