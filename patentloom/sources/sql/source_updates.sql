-- needs: missing_marks
SELECT update_id, revised_at, received_at,
       CASE WHEN COLUMNS('^patent_') NOT IN (SELECT mark FROM missing_marks) THEN COLUMNS('^patent_') END
FROM patent_updates
