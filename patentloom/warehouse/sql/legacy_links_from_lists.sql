-- needs: source_patents, source_legacy_applications
SELECT DISTINCT patent_id, listed AS inventor_id, unnest(string_split(coalesce(assignee_id, ''), '|')) AS company_id
FROM (
    SELECT *, unnest(string_split(coalesce(inventor_id, ''), '|')) AS listed
    FROM source_legacy_applications SEMI JOIN source_patents USING (patent_id)
)
