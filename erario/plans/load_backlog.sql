-- uses: latest_files, run_outcomes, run_deadlines
WITH settings AS (
    SELECT entity, job_name, run_id, CASE WHEN json_valid(config) THEN config END AS config FROM ledger_entries
), runs AS (
    SELECT r.*, dataset,
        outcome = 'open' AND epoch_us(started_at) < (SELECT abandoned_before_us FROM run_deadlines) AS lost
    FROM run_outcomes r JOIN statement_names ON job_name IN (job_prefix || 'single', job_prefix || 'bulk')
    WHERE NOT EXISTS (
        FROM settings s WHERE (s.entity, s.job_name, s.run_id) = (r.entity, r.job_name, r.run_id)
        AND ((config ->> 'year') IS NOT NULL OR (config ->> 'prefix') <> folder))
)
SELECT dataset, entity, fiscal_year, doc_id, modified_at,
    max(started_at) FILTER (outcome = 'success') AS loaded_at,
    count(*) FILTER (started_at >= modified_at AND (outcome = 'fail' OR lost)) AS attempts,
    CASE WHEN loaded_at >= modified_at THEN 'current' WHEN bool_or(outcome = 'open' AND NOT lost) THEN 'running'
        WHEN attempts >= 3 THEN 'given_up' WHEN attempts > 0 THEN 'retry'
        WHEN loaded_at IS NOT NULL THEN 'changed' ELSE 'new' END AS state
FROM latest_files JOIN workbooks USING (doc_id) LEFT JOIN runs USING (dataset, entity)
GROUP BY dataset, entity, fiscal_year, doc_id, modified_at
