-- needs: inventorships, holdings
WITH sole AS (SELECT patent_id, min(company_id) AS company_id FROM holdings GROUP BY ALL HAVING count(*) = 1)
SELECT inventor_id, patent_id, filing_date, lag(company_id) OVER career AS from_company, company_id AS to_company,
       (filing_date::DATE - lag(filing_date::DATE) OVER career)::INT AS gap_days
FROM inventorships JOIN sole USING (patent_id)
WHERE filing_date IS NOT NULL
WINDOW career AS (PARTITION BY inventor_id ORDER BY filing_date, patent_id)
QUALIFY from_company != to_company
