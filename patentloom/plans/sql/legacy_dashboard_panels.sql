-- needs: legacy_dashboard_frame
WITH counted AS (
    SELECT panel, label, count(DISTINCT patent_id) AS amount
    FROM (
        UNPIVOT (
            SELECT patent_id, inventor_name AS inventor, country, year::VARCHAR AS year FROM legacy_dashboard_frame
        )
        ON inventor, country, year INTO NAME panel VALUE label
    )
    GROUP BY panel, label
    QUALIFY panel = 'year' OR row_number() OVER (PARTITION BY panel ORDER BY amount DESC, label) <= 10
)
SELECT *, CASE WHEN panel = 'country'
               THEN printf('%.1f%%', round_even(1000 * amount / sum(amount) OVER (PARTITION BY panel), 0) / 10)
          END AS share
FROM counted
UNION ALL SELECT 'metric', 'Total Patents', count(DISTINCT patent_id), NULL FROM legacy_dashboard_frame
UNION ALL SELECT 'metric', 'Unique Inventors', count(DISTINCT inventor_name), NULL FROM legacy_dashboard_frame
UNION ALL SELECT 'metric', 'Unique Companies', count(DISTINCT company_name), NULL FROM legacy_dashboard_frame
