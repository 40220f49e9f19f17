-- needs: offered_links, source_patents
SELECT * FROM offered_links SEMI JOIN source_patents USING (patent_id)
