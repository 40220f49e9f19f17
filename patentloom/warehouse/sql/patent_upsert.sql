-- needs: clean_patents, source_updates, source_abstracts, accepted_dates
WITH winners AS (
    SELECT * FROM source_updates
    WHERE patent_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patent_id ORDER BY revised_at DESC NULLS LAST, update_id DESC) = 1
)
SELECT patent_id, patent_title AS title, strftime(day, '%Y-%m-%d') AS filing_date, strftime(day, '%Y') AS year,
       coalesce(patent_abstract, 'No abstract available') AS abstract, update_id
FROM winners LEFT JOIN accepted_dates USING (patent_date) LEFT JOIN source_abstracts USING (patent_id)
UNION ALL
SELECT *, NULL FROM clean_patents ANTI JOIN winners USING (patent_id)
