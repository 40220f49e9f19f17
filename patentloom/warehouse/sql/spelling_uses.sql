-- Each spelling of each company id with the number of mentions that use it.
-- needs: source_assignees, source_assignee_names
SELECT disamb_assignee_id_20251231 AS company_id, raw_assignee_organization AS name,
       count(DISTINCT (patent_id, assignee_sequence)) AS mentions
FROM source_assignees JOIN source_assignee_names USING (patent_id, assignee_sequence)
WHERE company_id IS NOT NULL AND name IS NOT NULL
GROUP BY ALL
