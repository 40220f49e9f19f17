-- needs: clean_patents, clean_inventors, clean_companies
WITH measured AS (
    SELECT 'clean_patents' AS export_name,
           [count(*), count(*) - count(COLUMNS(*)), coalesce(sum(length(COLUMNS(*))), 0)::BIGINT]
    FROM clean_patents
    UNION ALL BY NAME
    SELECT 'clean_inventors' AS export_name,
           [count(*), count(*) - count(COLUMNS(*)), coalesce(sum(length(COLUMNS(*))), 0)::BIGINT]
    FROM clean_inventors
    UNION ALL BY NAME
    SELECT 'clean_companies' AS export_name,
           [count(*), count(*) - count(COLUMNS(*)), coalesce(sum(length(COLUMNS(*))), 0)::BIGINT]
    FROM clean_companies
)
SELECT export_name, column_name, figures[1] AS row_count, figures[2] AS null_count, figures[3] AS char_count
FROM (UNPIVOT measured ON COLUMNS(* EXCLUDE export_name) INTO NAME column_name VALUE figures)
