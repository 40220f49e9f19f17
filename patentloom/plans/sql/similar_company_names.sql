-- Compares all names with each other, which only small tables allow.
-- needs: clean_companies
WITH reduced AS (
    SELECT company_id, regexp_replace(lower(name), '[^\pL\p{Nd}]', '', 'g') AS text
    FROM clean_companies WHERE name != 'Unknown Assignee' AND length(text) >= 6
), alphabet AS (
    SELECT string_agg(DISTINCT letter, '') AS letters
    FROM (SELECT unnest(string_split(text, '')) AS letter FROM reduced)
), recoded AS (
    -- DuckDB's edit distance counts bytes, so each of up to 127 letters is given a one-byte code.
    SELECT company_id,
           array_to_string([chr(instr(letters, letter)::INT) FOR letter IN string_split(text, '')], '') AS text
    FROM (SELECT *, (SELECT letters FROM alphabet) AS letters FROM reduced)
)
SELECT a.company_id AS company_a, b.company_id AS company_b, min(levenshtein(a.text, b.text))::INT AS distance
FROM recoded AS a JOIN recoded AS b ON a.company_id < b.company_id AND abs(length(a.text) - length(b.text)) <= 2
GROUP BY ALL
HAVING distance <= 2
