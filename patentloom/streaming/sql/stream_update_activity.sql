-- needs: source_updates
SELECT revised_at::DATE AS revision_day, count(DISTINCT update_id) AS updates, count(DISTINCT patent_id) AS patents,
       count(DISTINCT update_id) FILTER (received_at > revised_at + INTERVAL 24 HOURS) AS late_updates
FROM source_updates
WHERE revised_at IS NOT NULL
GROUP BY ALL
