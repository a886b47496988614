SELECT * REPLACE (
        CASE WHEN isfinite(amount) THEN amount END AS amount
    ),
    try_cast(amount::TEXT AS DECIMAL(30, 2)) AS amount_cents
FROM balance_lines
QUALIFY load_id = max(load_id) OVER (PARTITION BY entity, fiscal_year)
