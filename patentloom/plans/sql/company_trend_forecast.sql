-- needs: holdings, clean_patents
WITH series AS (
    SELECT company_id, unnest(generate_series(min(year::INT), (SELECT max(year::INT) FROM clean_patents))) AS year
    FROM holdings GROUP BY company_id
), counted AS (
    SELECT company_id, year, count(patent_id) AS patents
    FROM series LEFT JOIN (SELECT patent_id, company_id, year::INT AS year FROM holdings) USING (company_id, year)
    GROUP BY ALL
)
SELECT company_id, count(*)::INT AS years, CASE WHEN count(*) > 1 THEN regr_slope(patents, year) ELSE 0 END AS slope,
       (max(year) + 1)::INT AS forecast_year,
       greatest(avg(patents) + slope * (forecast_year - avg(year)), 0) AS forecast
FROM counted
GROUP BY company_id
