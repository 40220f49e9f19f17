-- needs: clean_patents, source_updates, accepted_dates
WITH states AS (
    SELECT patent_id, title, filing_date, NULL::BIGINT AS update_id, NULL::TIMESTAMP AS valid_from FROM clean_patents
    UNION
    SELECT patent_id, patent_title, strftime(day, '%Y-%m-%d'), update_id, revised_at
    FROM source_updates LEFT JOIN accepted_dates USING (patent_date)
), changes AS (
    SELECT * FROM states
    WHERE patent_id IS NOT NULL
    WINDOW in_time AS (PARTITION BY patent_id ORDER BY valid_from NULLS FIRST, update_id NULLS FIRST)
    QUALIFY row_number() OVER in_time = 1
         OR title IS DISTINCT FROM lag(title) OVER in_time
         OR filing_date IS DISTINCT FROM lag(filing_date) OVER in_time
)
SELECT patent_id, CAST(row_number() OVER by_time AS INTEGER) AS version, title, filing_date, update_id, valid_from,
       lead(valid_from) OVER by_time AS valid_to, lead(patent_id) OVER by_time IS NULL AS is_current
FROM changes
WINDOW by_time AS (PARTITION BY patent_id ORDER BY valid_from NULLS FIRST, update_id NULLS FIRST)
