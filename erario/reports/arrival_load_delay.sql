-- uses: routed_records, run_outcomes
SELECT event_id, record_idx, u.entity, dataset, sent_at, job_name, run_id,
    (epoch_us(ended_at) - epoch_us(sent_at)) / 1e6 AS delay_seconds
FROM routed_records u
LEFT JOIN run_outcomes r
    ON r.entity = u.entity AND outcome = 'success' AND started_at >= sent_at AND starts_with(job_name, job_prefix)
WHERE u.entity IS NOT NULL AND dataset IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id, record_idx ORDER BY started_at, job_name, run_id) = 1
