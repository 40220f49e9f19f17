-- needs: source_inventors, source_patents
SELECT inventor_id, count(DISTINCT patent_id) AS patent_count, patent_count > 100 AS prolific
FROM source_inventors SEMI JOIN source_patents USING (patent_id)
WHERE inventor_id IS NOT NULL
GROUP BY inventor_id
