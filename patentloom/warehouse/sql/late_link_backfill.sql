-- needs: offered_links, source_updates, source_patents
SELECT * FROM offered_links SEMI JOIN source_updates USING (patent_id) ANTI JOIN source_patents USING (patent_id)
