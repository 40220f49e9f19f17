-- needs: holdings, spelling_uses
SELECT company_id, coalesce(most_used, 'Unknown Assignee') AS company_name, coalesce(spellings, 0) AS spelling_count,
       patent_count, rank() OVER (ORDER BY patent_count DESC) AS rank
FROM (SELECT company_id, count(*) AS patent_count FROM holdings GROUP BY ALL)
LEFT JOIN (
    SELECT company_id, first(name ORDER BY mentions DESC, name) AS most_used, count(*) AS spellings
    FROM spelling_uses GROUP BY ALL
) USING (company_id)
