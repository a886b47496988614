-- uses: routed_records, job_names
SELECT event_id, coalesce(job_prefix || 'single', requested) AS target,
    CASE WHEN job_prefix IS NOT NULL THEN 'key' WHEN requested IS NOT NULL THEN 'payload' ELSE 'default' END AS chosen_by,
    coalesce(coalesce(job_prefix || 'single', requested) IN (SELECT job_name FROM job_names), false) AS accepted
FROM (
    SELECT DISTINCT event_id, try_cast(payload AS JSON) AS message,
        CASE WHEN json_type(message, '$.pipeline') = 'VARCHAR' THEN nullif(message ->> '$.pipeline', '') END AS requested
    FROM notifications
)
JOIN routed_records USING (event_id)
WHERE record_idx <= 0
