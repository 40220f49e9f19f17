-- needs: source_assignees
WITH moves (old_release, new_release, old_id, new_id) AS (
    SELECT '20230630', '20240930', disamb_assignee_id_20230630, disamb_assignee_id_20240930 FROM source_assignees
    UNION ALL
    SELECT '20240930', '20251231', disamb_assignee_id_20240930, disamb_assignee_id_20251231 FROM source_assignees
), pairs AS (
    SELECT *, count(*) AS row_count FROM moves WHERE old_id IS NOT NULL AND new_id IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN count(*) OVER of_old > 1 AND count(*) OVER of_new > 1 THEN 'mixed'
               WHEN count(*) OVER of_old > 1 THEN 'split'
               WHEN count(*) OVER of_new > 1 THEN 'merged'
               WHEN old_id = new_id THEN 'same'
               ELSE 'renamed' END AS kind
FROM pairs
WINDOW of_old AS (PARTITION BY old_release, old_id), of_new AS (PARTITION BY old_release, new_id)
