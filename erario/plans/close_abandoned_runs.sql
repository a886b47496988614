-- uses: job_names, run_outcomes, run_deadlines
SELECT entity, job_name, run_id, started_at,
    if(abandoned, (SELECT ledger_end FROM run_deadlines), ended_at) AS ended_at,
    if(abandoned, 'fail', outcome) AS outcome, abandoned
FROM (
    SELECT *, coalesce(outcome = 'open' AND job_name IN (FROM job_names)
        AND epoch_us(started_at) < (SELECT abandoned_before_us FROM run_deadlines), false) AS abandoned
    FROM run_outcomes)
