-- The older warehouse's patents per inventor name, company name and country, each list numbered.
-- needs: legacy_links_from_files, legacy_clean_inventors, legacy_clean_companies
WITH invented AS (
    SELECT * FROM legacy_links_from_files JOIN legacy_clean_inventors USING (inventor_id) WHERE inventor_id != 'UNKNOWN'
), labelled AS (
    SELECT 'inventor' AS kind, name AS label, patent_id FROM invented
    UNION SELECT 'country', country, patent_id FROM invented WHERE country != 'Unknown'
    UNION SELECT 'company', name, patent_id
    FROM legacy_links_from_files JOIN legacy_clean_companies USING (company_id) WHERE company_id != 'UNKNOWN'
)
SELECT kind, label, count(*) AS patents, row_number() OVER (PARTITION BY kind ORDER BY patents DESC, label) AS place
FROM labelled
GROUP BY kind, label
