-- uses: statement_names
WITH messages AS (
    SELECT DISTINCT event_id, sent_at, try_cast(payload AS JSON) -> '$.Records[*]' AS records FROM notifications
), records AS (
    SELECT event_id, (generate_subscripts(records, 1) - 1)::INT AS record_idx, unnest(records) AS record FROM messages
), uploads AS (
    -- Each well-formed UTF-8 sequence is decoded on its own; any other escape becomes U+FFFD.
    SELECT event_id, record_idx, record ->> '$.s3.bucket.name' AS entity,
        array_to_string([
            CASE WHEN length(piece) = 1 THEN replace(piece, '+', ' ')
                ELSE coalesce(try(decode(unhex(replace(piece, '%', '')))), chr(65533)) END
            FOR piece IN regexp_extract_all(record ->> '$.s3.object.key',
                '(?is)%[cd][0-9a-f]%[89ab][0-9a-f]|%e[0-9a-f](%[89ab][0-9a-f]){1,2}'
                || '|%f[0-4](%[89ab][0-9a-f]){1,3}|%[0-9a-f]{2}|.')
        ], '') AS object_key
    FROM records
    WHERE (record ->> '$.eventSource') = 'aws:s3'
)
SELECT event_id, sent_at, coalesce(record_idx, -1) AS record_idx, entity, object_key, dataset, stem, job_prefix
FROM messages
LEFT JOIN records USING (event_id)
LEFT JOIN uploads USING (event_id, record_idx)
LEFT JOIN statement_names ON starts_with(object_key, folder)
