-- needs: offered_links, source_patents
WITH marked AS (SELECT *, patent_id IN (SELECT patent_id FROM source_patents) AS kept FROM offered_links)
SELECT side, count(linked_id) AS raw_rows, count(linked_id) FILTER (patent_id IS NULL) AS no_patent_id,
       count(patent_id) FILTER (NOT kept) AS unknown_patent, count(*) FILTER (kept) AS kept_rows,
       count(*) FILTER (kept AND linked_id = 'UNKNOWN') AS unknown_id_rows,
       kept_rows - count(DISTINCT (patent_id, linked_id)) FILTER (kept) AS repeated_rows
FROM (SELECT unnest(['inventor', 'assignee']) AS side) LEFT JOIN marked USING (side)
GROUP BY side
