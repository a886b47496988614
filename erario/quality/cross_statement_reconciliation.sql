-- uses: balance_in_force, expenditure_in_force, revenue_headings
WITH periods AS (
    SELECT entity, fiscal_year FROM balance_lines
    UNION SELECT entity, fiscal_year FROM expenditure_lines
    UNION SELECT entity, fiscal_year FROM revenue_lines
), figures AS (
    SELECT entity, fiscal_year, concept, amount_cents AS summary, NULL AS detail
    FROM balance_in_force WHERE type = 'devengado'
    UNION ALL
    SELECT entity, fiscal_year, 'A' || list_position(['I', 'II'], seccion), NULL, devengado_cents FROM revenue_headings
    UNION ALL
    SELECT entity, fiscal_year, 'B' || list_position(['I', 'II'], seccion), NULL, devengado_cents FROM expenditure_in_force
)
SELECT entity, fiscal_year, concept, sum(summary)::DOUBLE AS stated, sum(detail)::DOUBLE AS detailed,
    (sum(summary) - sum(detail))::DOUBLE AS gap,
    CASE WHEN gap IS NULL THEN 'missing' WHEN abs(gap) <= 1 THEN 'agrees' ELSE 'differs' END AS verdict
FROM (SELECT *, unnest(['A1', 'A2', 'B1', 'B2']) AS concept FROM periods)
LEFT JOIN figures USING (entity, fiscal_year, concept)
GROUP BY entity, fiscal_year, concept
