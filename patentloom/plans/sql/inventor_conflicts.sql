-- needs: source_inventors, source_locations, clean_inventors
SELECT inventor_id, count(DISTINCT disambig_inventor_name_first) AS first_names,
       count(DISTINCT disambig_inventor_name_last) AS last_names,
       list_sort(list_distinct(list(disambig_country))) AS countries, name AS chosen_name, country AS chosen_country
FROM source_inventors LEFT JOIN source_locations USING (location_id) JOIN clean_inventors USING (inventor_id)
GROUP BY ALL
HAVING first_names > 1 OR last_names > 1 OR len(countries) > 1
