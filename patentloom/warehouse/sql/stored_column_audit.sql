-- Every published column with its declared key, its filled and null rows and the rows that break the key.
-- needs: clean_patents, clean_inventors, clean_companies, inventor_links, assignee_links, relationships_view
WITH declared (table_name, column_name, primary_key, refers_to) AS (
    VALUES ('patents', 'patent_id', true, NULL), ('patents', 'title', false, NULL),
           ('patents', 'filing_date', false, NULL), ('patents', 'year', false, NULL),
           ('patents', 'abstract', false, NULL),
           ('inventors', 'inventor_id', true, NULL), ('inventors', 'name', false, NULL),
           ('inventors', 'country', false, NULL),
           ('companies', 'company_id', true, NULL), ('companies', 'name', false, NULL),
           ('patent_inventor', 'patent_id', false, 'patents'), ('patent_inventor', 'rel_id', false, 'inventors'),
           ('patent_assignee', 'patent_id', false, 'patents'), ('patent_assignee', 'company_id', false, 'companies'),
           ('patent_relationships', 'patent_id', false, NULL), ('patent_relationships', 'inventor_id', false, NULL),
           ('patent_relationships', 'company_id', false, NULL)
),
cells AS MATERIALIZED (
    SELECT table_name, column_name, cell, count(*) AS copies
    FROM (
        SELECT 'patents' AS table_name, * FROM clean_patents
        UNION ALL BY NAME SELECT 'inventors' AS table_name, * FROM clean_inventors
        UNION ALL BY NAME SELECT 'companies' AS table_name, * FROM clean_companies
        UNION ALL BY NAME SELECT 'patent_inventor' AS table_name, * FROM inventor_links
        UNION ALL BY NAME SELECT 'patent_assignee' AS table_name, * FROM assignee_links
        UNION ALL BY NAME SELECT 'patent_relationships' AS table_name, * FROM relationships_view
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
    GROUP BY ALL
),
ids AS (
    SELECT table_name AS target, cell AS id FROM cells JOIN declared USING (table_name, column_name) WHERE primary_key
)
SELECT table_name, column_name, table_name = 'patent_relationships' AS is_view, primary_key, refers_to,
       coalesce(sum(copies) FILTER (cell IS NOT NULL), 0)::BIGINT AS filled_rows,
       coalesce(sum(copies) FILTER (cell IS NULL), 0)::BIGINT AS null_rows,
       CASE WHEN primary_key THEN coalesce(sum(copies) FILTER (cell IS NOT NULL AND copies > 1), 0)
            WHEN refers_to IS NOT NULL THEN coalesce(sum(copies) FILTER (id IS NULL), 0)
       END::BIGINT AS violating_rows
FROM declared LEFT JOIN cells USING (table_name, column_name) LEFT JOIN ids ON target = refers_to AND id = cell
GROUP BY table_name, column_name, primary_key, refers_to
