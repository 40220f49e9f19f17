-- needs: dashboard_frame
SELECT count(DISTINCT patent_id) AS total_patents, count(DISTINCT inventor_name) AS unique_inventors,
       count(DISTINCT company_name) AS unique_companies
FROM dashboard_frame
