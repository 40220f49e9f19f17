-- needs: holdings, company_canonical_ranking
SELECT year, (row_number() OVER (PARTITION BY year ORDER BY patents DESC, company_id))::INT AS position, company_id,
       company_name, patents AS patent_count
FROM (SELECT year, company_id, count(*) AS patents FROM holdings WHERE year IS NOT NULL GROUP BY ALL)
JOIN company_canonical_ranking USING (company_id)
QUALIFY position <= 10
