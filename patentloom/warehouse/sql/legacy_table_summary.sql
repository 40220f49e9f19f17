-- The summary rows of the older warehouse that do not depend on where its links come from.
-- needs: legacy_clean_patents, legacy_clean_inventors, legacy_clean_companies
SELECT 'patents' AS table_name, count(*) AS row_count, count(DISTINCT patent_id) AS distinct_ids,
       count(*) FILTER (title = 'Unknown') AS default_rows
FROM legacy_clean_patents
UNION ALL
SELECT 'inventors', count(*), count(DISTINCT inventor_id), count(*) FILTER (country = 'Unknown')
FROM legacy_clean_inventors
UNION ALL
SELECT 'companies', count(*), count(DISTINCT company_id), count(*) FILTER (name = 'Unknown Assignee')
FROM legacy_clean_companies
