-- needs: source_patents, source_abstracts, accepted_dates
SELECT patent_id, patent_title AS title, strftime(day, '%Y-%m-%d') AS filing_date, strftime(day, '%Y') AS year,
       coalesce(patent_abstract, 'No abstract available') AS abstract
FROM source_patents
LEFT JOIN accepted_dates USING (patent_date)
LEFT JOIN source_abstracts USING (patent_id)
