-- needs: clean_patents
SELECT * FROM clean_patents WHERE year::INT BETWEEN 1976 AND 2024
