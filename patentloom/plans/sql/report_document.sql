-- needs: clean_patents, report_top_inventors, report_top_companies, report_country_share
SELECT count(*) AS total_patents,
       (SELECT coalesce(list({name: inventor_name, patents: patent_count} ORDER BY rank), [])
        FROM report_top_inventors) AS top_inventors,
       (SELECT coalesce(list({name: company_name, patents: patent_count} ORDER BY position), [])
        FROM report_top_companies WHERE position <= 10) AS top_companies,
       (SELECT coalesce(list({country: country, share: share_percent} ORDER BY patent_count DESC, country), [])
        FROM report_country_share) AS top_countries
FROM clean_patents
