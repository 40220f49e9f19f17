-- needs: missing_marks
SELECT CASE WHEN COLUMNS(*) NOT IN (SELECT mark FROM missing_marks) THEN COLUMNS(*) END FROM raw_abstracts
