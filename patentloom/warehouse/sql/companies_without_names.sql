-- needs: source_assignees
SELECT DISTINCT disamb_assignee_id_20251231 AS company_id, 'Unknown Assignee' AS name FROM source_assignees
