-- Every raw link row of both sides, whether or not its patent is known.
-- needs: source_inventors, source_assignees
SELECT 'inventor' AS side, patent_id, coalesce(inventor_id, 'UNKNOWN') AS linked_id FROM source_inventors
UNION ALL
SELECT 'assignee', patent_id, coalesce(disamb_assignee_id_20251231, 'UNKNOWN') FROM source_assignees
