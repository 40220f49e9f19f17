-- needs: clean_patents, clean_inventors, clean_companies, legacy_clean_inventors, legacy_clean_companies
WITH keyed (table_name, key_value, content) AS (
    SELECT 'clean_patents', patent_id, [title, filing_date] FROM clean_patents
    UNION ALL SELECT 'clean_inventors', inventor_id, [name, country] FROM clean_inventors
    UNION ALL SELECT 'clean_companies', company_id, [name] FROM clean_companies
    UNION ALL SELECT 'legacy_clean_inventors', inventor_id, [name, country] FROM legacy_clean_inventors
    UNION ALL SELECT 'legacy_clean_companies', company_id, [name] FROM legacy_clean_companies
)
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT content) AS distinct_rows
FROM keyed WHERE key_value IS NOT NULL GROUP BY ALL HAVING row_count > 1
