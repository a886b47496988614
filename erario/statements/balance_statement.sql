-- uses: balance_coded_rows
SELECT doc_id,
    translate(to_base64(unhex(sha256(array_to_string(
        [strlen(part) || ':' || part FOR part IN [dataset, entity, fiscal_year::TEXT, concept, type]], ':')))),
        '+/=', '-_') AS surrogate_key,
    concept, sublabel, fiscal_year || '_CP' AS year_quarter, make_date(fiscal_year, 12, 31) AS full_date,
    type, amount, entity, fiscal_year
FROM (
    SELECT *, unnest(['estimated_or_approved', 'devengado', 'recaudado_pagado']) AS type,
        unnest([amount_at[2], amount_at[3], amount_at[4]]) AS amount
    FROM balance_coded_rows
    WHERE row_idx = kept_row
)
