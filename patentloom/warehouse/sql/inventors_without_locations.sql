-- needs: clean_inventors
SELECT inventor_id, name, 'Unknown' AS country FROM clean_inventors
