-- One row for each entry of each readable API response.
SELECT *, entry ->> '$.identification.registryId' AS registry_id, entry ->> '$.status.overallStatus' AS overall_status
FROM (
    SELECT response_id, fetched_at, unnest(entries) AS entry, generate_subscripts(entries, 1)::INTEGER AS entry_no
    FROM (SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.studies[*]') AS entries
        FROM api_responses)
)
