-- needs: inventor_links, assignee_links
SELECT patent_id, rel_id AS inventor_id, company_id FROM inventor_links LEFT JOIN assignee_links USING (patent_id)
