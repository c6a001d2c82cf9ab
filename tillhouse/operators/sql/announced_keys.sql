-- The keys that each event announces, in either shape of payload.
SELECT DISTINCT event_id, object_key
FROM (
    SELECT event_id,
           unnest(if(json_type(document, '$.Records') = 'ARRAY',
                     document ->> '$.Records[*].s3.object.key', [document ->> '$.key'])) AS object_key
    FROM ${readable_events}
)
WHERE object_key IS NOT NULL
