-- needs: source_inventors, source_patents
SELECT patent_id, coalesce(inventor_id, 'UNKNOWN') AS rel_id
FROM source_inventors SEMI JOIN source_patents USING (patent_id)
