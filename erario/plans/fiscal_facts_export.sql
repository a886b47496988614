-- uses: balance_in_force, expenditure_in_force, revenue_in_force
SELECT 'balance' AS dataset, surrogate_key,
    CASE type WHEN 'estimated_or_approved' THEN 'planned' WHEN 'devengado' THEN 'accrued'
        WHEN 'recaudado_pagado' THEN 'settled' END AS stage,
    entity, fiscal_year, NULL::TEXT AS seccion, concept AS code, sublabel AS label, amount
FROM balance_in_force
WHERE stage IS NOT NULL
UNION ALL
SELECT 'expenditure', surrogate_key, unnest(['planned', 'accrued', 'settled']), entity, fiscal_year, seccion,
    codigo, concepto, unnest([aprobado, devengado, pagado])
FROM expenditure_in_force
UNION ALL
SELECT 'revenue', surrogate_key, unnest(['planned', 'accrued', 'settled']), entity, fiscal_year, seccion,
    coalesce(clave_secundaria, clave_primaria), concepto, unnest([estimado, devengado, recaudado])
FROM revenue_in_force
