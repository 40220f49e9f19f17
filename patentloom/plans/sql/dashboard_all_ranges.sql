-- needs: dashboard_frame, dashboard_year_bounds
WITH
starts AS (SELECT unnest(generate_series(min_year, max_year))::INT AS year_from, max_year FROM dashboard_year_bounds),
spans AS (SELECT year_from, unnest(generate_series(year_from, max_year))::INT AS year_to FROM starts),
seen AS (
    SELECT DISTINCT year::INT AS year, kind, value
    FROM (UNPIVOT dashboard_frame ON patent_id, inventor_name, company_name INTO NAME kind VALUE value)
)
SELECT year_from, year_to, count(*) FILTER (kind = 'patent_id') AS total_patents,
       count(DISTINCT value) FILTER (kind = 'inventor_name') AS unique_inventors,
       count(DISTINCT value) FILTER (kind = 'company_name') AS unique_companies
FROM spans LEFT JOIN seen ON year BETWEEN year_from AND year_to
GROUP BY ALL
