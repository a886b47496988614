-- uses: expenditure_in_force
WITH this_year AS (
    SELECT entity, fiscal_year, codigo, coalesce(sum(devengado_cents), 0) AS cents FROM expenditure_in_force GROUP BY ALL
), last_year AS (
    SELECT * REPLACE (fiscal_year + 1 AS fiscal_year) FROM this_year
)
SELECT entity, fiscal_year, codigo,
    CASE WHEN l.cents IS NULL THEN 'new' WHEN t.cents IS NULL THEN 'discontinued' ELSE 'continued' END AS state,
    coalesce(t.cents, 0)::DOUBLE AS devengado, coalesce(l.cents, 0)::DOUBLE AS previous_devengado,
    (coalesce(t.cents, 0) - coalesce(l.cents, 0))::DOUBLE AS change,
    CASE WHEN l.cents > 0 THEN change / previous_devengado END AS growth
FROM this_year t
FULL JOIN last_year l USING (entity, fiscal_year, codigo)
JOIN (SELECT entity, fiscal_year FROM this_year INTERSECT SELECT entity, fiscal_year FROM last_year)
    USING (entity, fiscal_year)
