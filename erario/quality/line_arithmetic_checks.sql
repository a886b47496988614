-- uses: expenditure_in_force, revenue_in_force
SELECT * REPLACE (gap::DOUBLE AS gap)
FROM (
    SELECT 'expenditure' AS dataset, surrogate_key,
        unnest(['modified', 'underspend', 'overspent', 'oversettled']) AS rule, entity, fiscal_year,
        unnest([modificado_cents - ampliaciones_reducciones_cents - aprobado_cents,
            subejercicio_cents - modificado_cents + devengado_cents,
            devengado_cents - modificado_cents, pagado_cents - devengado_cents]) AS gap
    FROM expenditure_in_force
    UNION ALL
    SELECT 'revenue', surrogate_key, unnest(['modified', 'difference', 'oversettled']), entity, fiscal_year,
        unnest([modificado_cents - ampliaciones_reducciones_cents - estimado_cents,
            diferencia_cents - recaudado_cents + estimado_cents, recaudado_cents - devengado_cents])
    FROM revenue_in_force
)
WHERE gap > 1 OR gap < -1 AND rule NOT LIKE 'over%'
