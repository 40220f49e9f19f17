-- needs: holdings, legacy_links_from_files
WITH older AS (SELECT DISTINCT patent_id, company_id FROM legacy_links_from_files WHERE company_id != 'UNKNOWN')
SELECT patent_id,
       coalesce(list(company_id ORDER BY company_id) FILTER (older.company_id IS NULL), []) AS only_current,
       coalesce(list(company_id ORDER BY company_id) FILTER (holdings.company_id IS NULL), []) AS only_legacy,
       count(*) FILTER (holdings.company_id = older.company_id) AS shared_count
FROM holdings FULL JOIN older USING (patent_id, company_id)
GROUP BY patent_id
HAVING shared_count < count(*)
