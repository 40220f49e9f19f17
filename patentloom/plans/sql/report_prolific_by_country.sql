-- needs: prolific_by_country
SELECT country, num_prolific_inventors AS num_prolific, total_patents_by_them AS total_patents FROM prolific_by_country
