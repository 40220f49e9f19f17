-- Every date text in use that names a real day within the accepted span.
-- needs: source_patents, source_updates
SELECT patent_date, day
FROM (
    SELECT patent_date, CAST(try_strptime(patent_date, '%Y-%m-%d') AS DATE) AS day
    FROM (SELECT patent_date FROM source_patents UNION SELECT patent_date FROM source_updates)
    WHERE regexp_full_match(patent_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
)
WHERE day BETWEEN DATE '1677-09-22' AND DATE '2262-04-11'
