-- needs: clean_patents, legacy_league_tables
WITH shown AS (SELECT *, (SELECT count(*) FROM clean_patents) AS total FROM legacy_league_tables WHERE place <= 10)
SELECT (SELECT count(*) FROM clean_patents) AS total_patents,
       coalesce(list({name: label, patents: patents} ORDER BY place) FILTER (kind = 'inventor'), []) AS top_inventors,
       coalesce(list({name: label, patents: patents} ORDER BY place) FILTER (kind = 'company'), []) AS top_companies,
       coalesce(list({country: label, share: ((20000 * patents + total) // (2 * total)) / 100} ORDER BY place)
                FILTER (kind = 'country'), []) AS top_countries
FROM shown
