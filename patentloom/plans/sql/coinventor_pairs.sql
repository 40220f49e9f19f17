-- needs: inventorships
SELECT a.inventor_id AS inventor_a, b.inventor_id AS inventor_b, count(*) AS joint_patents,
       min(a.filing_date) AS first_date, max(a.filing_date) AS last_date
FROM inventorships AS a JOIN inventorships AS b ON a.patent_id = b.patent_id AND a.inventor_id < b.inventor_id
GROUP BY ALL
