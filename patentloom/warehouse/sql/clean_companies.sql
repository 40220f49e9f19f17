-- needs: companies_without_names, spelling_uses
SELECT company_id, coalesce(spelling_uses.name, ids.name) AS name
FROM companies_without_names AS ids LEFT JOIN spelling_uses USING (company_id)
