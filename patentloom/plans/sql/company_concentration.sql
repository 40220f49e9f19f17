-- needs: holdings
SELECT year, count(*) AS companies, sum(held)::BIGINT AS holdings, sum(share) FILTER (place <= 10) AS top10_share,
       sum(share * share) AS hhi
FROM (
    SELECT year, count(*) AS held, held / sum(held) OVER (PARTITION BY year) AS share,
           row_number() OVER (PARTITION BY year ORDER BY held DESC) AS place
    FROM holdings WHERE year IS NOT NULL GROUP BY year, company_id
)
GROUP BY year
