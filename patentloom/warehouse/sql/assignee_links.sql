-- needs: source_assignees, source_patents
SELECT patent_id, coalesce(disamb_assignee_id_20251231, 'UNKNOWN') AS company_id
FROM source_assignees SEMI JOIN source_patents USING (patent_id)
