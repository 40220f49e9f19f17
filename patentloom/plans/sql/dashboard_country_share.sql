-- needs: dashboard_frame
SELECT *, printf('%.1f%%', round_even(1000 * patents / sum(patents) OVER (), 0) / 10) AS share
FROM (
    SELECT country, count(DISTINCT patent_id) AS patents
    FROM dashboard_frame WHERE country != 'Unknown' GROUP BY ALL ORDER BY patents DESC, country LIMIT 10
)
