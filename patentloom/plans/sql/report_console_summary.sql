-- needs: clean_patents, report_top_inventors, report_top_companies, report_country_share
WITH lines (section, place, line) AS (
    VALUES (1, 0, 'Top Inventors:'), (2, 0, 'Top Companies:'), (3, 0, 'Top Countries (by inventor nationality):')
    UNION ALL SELECT 0, 0, format('Total Patents: {:,}', count(*)) FROM clean_patents
    UNION ALL SELECT 1, rank, format('  {} - {}', coalesce(inventor_name, 'nan'), patent_count)
    FROM report_top_inventors
    UNION ALL SELECT 2, position, format('  {} - {}', coalesce(company_name, 'nan'), patent_count)
    FROM report_top_companies
    UNION ALL
    SELECT 3, row_number() OVER (ORDER BY patent_count DESC, country),
           concat('  ', country, ' - ', share_percent, '% share')
    FROM report_country_share
)
SELECT (row_number() OVER (ORDER BY section, place))::INT AS line_no, line FROM lines WHERE place <= 5
