-- needs: source_updates, clean_patents, clean_inventors, clean_companies, inventor_links, assignee_links
WITH staff AS (
    SELECT patent_id, list({inventor_id: rel_id, name: name, country: country} ORDER BY rel_id) AS entries
    FROM (SELECT DISTINCT * FROM inventor_links WHERE rel_id != 'UNKNOWN')
    LEFT JOIN clean_inventors ON inventor_id = rel_id
    GROUP BY patent_id
),
owners AS (
    SELECT patent_id, list({company_id: company_id, names: names} ORDER BY company_id) AS entries
    FROM (SELECT DISTINCT * FROM assignee_links WHERE company_id != 'UNKNOWN')
    JOIN (SELECT company_id, list(name ORDER BY name) AS names FROM clean_companies GROUP BY 1) USING (company_id)
    GROUP BY patent_id
)
SELECT patent_id, abstract IS NOT NULL AS found, title, filing_date, abstract,
       CASE WHEN found THEN coalesce(staff.entries, []) END AS inventors,
       CASE WHEN found THEN coalesce(owners.entries, []) END AS companies
FROM (SELECT DISTINCT patent_id FROM source_updates WHERE patent_id IS NOT NULL)
LEFT JOIN clean_patents USING (patent_id) LEFT JOIN staff USING (patent_id) LEFT JOIN owners USING (patent_id)
