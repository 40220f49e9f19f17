-- needs: source_legacy_inventors
SELECT inventor_id, coalesce(nullif(stripped, ''), 'Unknown') AS name, coalesce(country, 'Unknown') AS country
FROM (
    SELECT *, concat(name_first, ' ', name_last) AS joined,
           regexp_replace(joined, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS stripped
    FROM source_legacy_inventors
)
