-- uses: routed_records
WITH gaps AS (
    SELECT *, epoch_us(sent_at) - lag(epoch_us(sent_at)) OVER (PARTITION BY entity ORDER BY sent_at) AS gap
    FROM routed_records
    WHERE entity IS NOT NULL AND dataset IS NOT NULL
)
SELECT entity, min(sent_at) AS first_at, max(sent_at) AS last_at, count(*) AS records,
    count(DISTINCT object_key) AS objects
FROM (SELECT *, count(*) FILTER (gap > 1800e6) OVER (PARTITION BY entity ORDER BY sent_at) AS burst FROM gaps)
GROUP BY entity, burst
