-- needs: source_patents, source_inventors, source_legacy_assignee_links
SELECT DISTINCT patent_id, coalesce(inventor_id, 'UNKNOWN') AS inventor_id,
       coalesce(assignee_id, 'UNKNOWN') AS company_id
FROM source_inventors FULL JOIN source_legacy_assignee_links USING (patent_id)
WHERE patent_id IN (SELECT patent_id FROM source_patents)
