-- needs: inventor_links, assignee_links, clean_patents, clean_inventors, clean_companies
-- needs: legacy_links_from_files, legacy_clean_patents, legacy_clean_inventors, legacy_clean_companies
WITH orphans (link_table, column_name, missing_id) AS (
    SELECT 'inventor_links', 'patent_id', patent_id FROM inventor_links ANTI JOIN clean_patents USING (patent_id)
    UNION ALL
    SELECT 'inventor_links', 'rel_id', rel_id FROM inventor_links ANTI JOIN clean_inventors ON rel_id = inventor_id
    UNION ALL
    SELECT 'assignee_links', 'patent_id', patent_id FROM assignee_links ANTI JOIN clean_patents USING (patent_id)
    UNION ALL
    SELECT 'assignee_links', 'company_id', company_id FROM assignee_links ANTI JOIN clean_companies USING (company_id)
    UNION ALL
    SELECT 'legacy_links_from_files', 'patent_id', patent_id
    FROM legacy_links_from_files ANTI JOIN legacy_clean_patents USING (patent_id)
    UNION ALL
    SELECT 'legacy_links_from_files', 'inventor_id', inventor_id
    FROM legacy_links_from_files ANTI JOIN legacy_clean_inventors USING (inventor_id)
    UNION ALL
    SELECT 'legacy_links_from_files', 'company_id', company_id
    FROM legacy_links_from_files ANTI JOIN legacy_clean_companies USING (company_id)
)
SELECT link_table, column_name, missing_id, count(*) AS link_rows FROM orphans GROUP BY ALL
