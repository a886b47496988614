-- uses: job_names
SELECT entity, job_name, coalesce(max(run_id), 0) + 1 AS next_run_id
FROM (SELECT entity, unnest((SELECT list(job_name) FROM job_names)) AS job_name FROM entities)
FULL JOIN ledger_entries USING (entity, job_name)
GROUP BY ALL
