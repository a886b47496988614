SELECT * FROM balance_batches
WHERE batch_id IN (SELECT batch_id FROM balance_batches GROUP BY ALL HAVING count(DISTINCT surrogate_key) = count(*))
QUALIFY batch_id = max(batch_id) OVER (PARTITION BY surrogate_key)
