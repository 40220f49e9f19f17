-- needs: dashboard_frame
SELECT year, count(DISTINCT patent_id) AS patent_count FROM dashboard_frame GROUP BY ALL
