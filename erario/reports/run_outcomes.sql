SELECT entity, job_name, run_id, count(*) FILTER (status = 'start') AS starts,
    min(logged_at) FILTER (status = 'start') AS started_at,
    max(logged_at) FILTER (status IN ('success', 'fail')) AS ended_at,
    coalesce(last(status ORDER BY logged_at, entry_id) FILTER (status IN ('success', 'fail')), 'open') AS outcome,
    (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS seconds, starts > 1 AS collided
FROM ledger_entries
GROUP BY entity, job_name, run_id
