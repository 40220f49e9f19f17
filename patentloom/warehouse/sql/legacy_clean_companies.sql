-- needs: source_legacy_assignees
SELECT assignee_id AS company_id, coalesce(organization, 'Unknown Assignee') AS name
FROM source_legacy_assignees
WHERE assignee_id IS NOT NULL
