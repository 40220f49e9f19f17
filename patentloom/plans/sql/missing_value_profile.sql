-- The outer join keeps a row of nulls for an empty table, which is then not counted.
-- needs: missing_marks
WITH cells AS (
    FROM (FROM (SELECT 'raw_patents' AS table_name) LEFT JOIN (SELECT true AS present, * FROM raw_patents) ON true)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, present))))
    UNION ALL
    FROM (FROM (SELECT 'raw_abstracts' AS table_name) LEFT JOIN (SELECT true AS present, * FROM raw_abstracts) ON true)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, present))))
    UNION ALL
    FROM (FROM (SELECT 'raw_inventors' AS table_name) LEFT JOIN (SELECT true AS present, * FROM raw_inventors) ON true)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, present))))
    UNION ALL
    FROM (FROM (SELECT 'raw_locations' AS table_name) LEFT JOIN (SELECT true AS present, * FROM raw_locations) ON true)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, present))))
    UNION ALL
    FROM (FROM (SELECT 'raw_assignees' AS table_name) LEFT JOIN (SELECT true AS present, * FROM raw_assignees) ON true)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, present))))
    UNION ALL
    FROM (FROM (SELECT 'raw_assignee_names' AS table_name)
          LEFT JOIN (SELECT true AS present, * FROM raw_assignee_names) ON true)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, present))))
)
SELECT table_name, column_name, count(present) AS row_count, count(present) FILTER (value IS NULL) AS null_count,
       count(*) FILTER (value = '') AS empty_count,
       count(*) FILTER (value != '' AND value IN (SELECT mark FROM missing_marks)) AS mark_count
FROM cells
GROUP BY table_name, column_name
