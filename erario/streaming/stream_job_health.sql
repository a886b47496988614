-- uses: run_outcomes
SELECT entity, job_name, count(*) FILTER (outcome = 'success') AS succeeded,
    count(*) FILTER (outcome = 'fail') AS failed, count(*) FILTER (outcome = 'open') AS still_open, last_success_at,
    count(*) FILTER (outcome = 'fail' AND coalesce(ended_at > last_success_at, true)) AS failures_since,
    failures_since >= 2 AS alert
FROM (
    SELECT *, max(ended_at) FILTER (outcome = 'success') OVER (PARTITION BY entity, job_name) AS last_success_at
    FROM run_outcomes
)
GROUP BY entity, job_name, last_success_at
