-- needs: legacy_table_summary, legacy_links_from_files
SELECT * FROM legacy_table_summary
UNION ALL
SELECT 'patent_relationships', count(*), count(DISTINCT patent_id),
       count(*) FILTER ('UNKNOWN' IN (inventor_id, company_id))
FROM legacy_links_from_files
