-- needs: holdings, inventor_links, clean_companies
SELECT name AS company_name, count(DISTINCT patent_id) AS patent_count
FROM holdings SEMI JOIN inventor_links USING (patent_id) JOIN clean_companies USING (company_id)
GROUP BY ALL ORDER BY patent_count DESC, company_name LIMIT 10
