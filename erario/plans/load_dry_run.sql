SELECT batch_id, count(*) AS row_count,
    count(*) FILTER (effect = 'null') AS null_keys, count(*) FILTER (effect = 'repeat') AS repeated,
    count(*) FILTER (effect = 'insert') AS inserts, count(*) FILTER (effect = 'same') AS unchanged,
    count(*) FILTER (effect = 'update') AS updates, null_keys + repeated = 0 AS upsert_ok
FROM (
    SELECT batch_id, CASE
        WHEN b.surrogate_key IS NULL THEN 'null'
        WHEN count(*) OVER (PARTITION BY batch_id, b.surrogate_key) > 1 THEN 'repeat'
        WHEN s.surrogate_key IS NULL THEN 'insert'
        WHEN (b.concept, b.sublabel, b.year_quarter, b.full_date, b.type, b.amount, b.entity, b.fiscal_year)
            IS NOT DISTINCT FROM
            (s.concept, s.sublabel, s.year_quarter, s.full_date, s.type, s.amount, s.entity, s.fiscal_year) THEN 'same'
        ELSE 'update' END AS effect
    FROM balance_batches b LEFT JOIN balance_lines s ON s.surrogate_key = b.surrogate_key
)
GROUP BY batch_id
