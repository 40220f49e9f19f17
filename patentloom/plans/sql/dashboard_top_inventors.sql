-- needs: dashboard_frame
SELECT *, (row_number() OVER (ORDER BY patent_count, inventor_name DESC))::INT AS chart_order
FROM (
    SELECT inventor_name, count(DISTINCT patent_id) AS patent_count
    FROM dashboard_frame WHERE inventor_name != 'Unknown Inventor'
    GROUP BY ALL ORDER BY patent_count DESC, inventor_name LIMIT 10
)
