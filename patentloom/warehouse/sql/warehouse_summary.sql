-- needs: clean_patents, clean_inventors, clean_companies, inventor_links, assignee_links, relationships_view
SELECT 'patents' AS table_name, count(*) AS row_count, count(DISTINCT patent_id) AS distinct_ids,
       count(*) FILTER (abstract = 'No abstract available') AS default_rows
FROM clean_patents
UNION ALL
SELECT 'inventors', count(*), count(DISTINCT inventor_id), count(*) FILTER (country = 'Unknown')
FROM clean_inventors
UNION ALL
SELECT 'companies', count(*), count(DISTINCT company_id), count(*) FILTER (name = 'Unknown Assignee')
FROM clean_companies
UNION ALL
SELECT 'patent_inventor', count(*), count(DISTINCT patent_id), count(*) FILTER (rel_id = 'UNKNOWN')
FROM inventor_links
UNION ALL
SELECT 'patent_assignee', count(*), count(DISTINCT patent_id), count(*) FILTER (company_id = 'UNKNOWN')
FROM assignee_links
UNION ALL
SELECT 'patent_relationships', count(*), count(DISTINCT patent_id), count(*) FILTER (company_id IS NULL)
FROM relationships_view
