WITH refused AS (
    SELECT batch_id FROM balance_batches
    GROUP BY batch_id, entity, fiscal_year, concept, type
    HAVING count(*) > 1 OR entity IS NULL OR fiscal_year IS NULL OR concept IS NULL OR type IS NULL
)
SELECT * EXCLUDE (batch_id)
FROM (
    SELECT * EXCLUDE (load_id) FROM balance_lines
    QUALIFY load_id = max(load_id) OVER (PARTITION BY entity, fiscal_year)
    UNION ALL BY NAME
    SELECT * FROM balance_batches ANTI JOIN refused USING (batch_id)
)
QUALIFY row_number() OVER (PARTITION BY entity, fiscal_year, concept, type ORDER BY batch_id DESC NULLS LAST) = 1
