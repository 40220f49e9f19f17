-- needs: source_inventors, source_locations
SELECT inventor_id, coalesce(nullif(trim(concat(given, ' ', family), ' '), ''), 'Unknown') AS name, country
FROM (
    SELECT inventor_id, max(disambig_inventor_name_first) AS given, max(disambig_inventor_name_last) AS family,
           coalesce(max(disambig_country), 'Unknown') AS country
    FROM source_inventors LEFT JOIN source_locations USING (location_id)
    GROUP BY inventor_id
)
