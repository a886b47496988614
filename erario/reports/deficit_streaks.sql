-- uses: balance_in_force
WITH years AS (
    SELECT entity, fiscal_year,
        sum(amount_cents) FILTER (concept = 'B1') + coalesce(sum(amount_cents) FILTER (concept = 'B2'), 0)
        - sum(amount_cents) FILTER (concept = 'A1') - coalesce(sum(amount_cents) FILTER (concept = 'A2'), 0) AS deficit,
        fiscal_year - row_number() OVER (PARTITION BY entity ORDER BY fiscal_year) AS streak
    FROM balance_in_force
    WHERE type = 'devengado'
    GROUP BY entity, fiscal_year
    HAVING deficit > 0
)
SELECT entity, min(fiscal_year) AS first_year, max(fiscal_year) AS last_year, count(*)::INT AS year_count,
    sum(deficit)::DOUBLE AS total_deficit, first(fiscal_year ORDER BY deficit DESC, fiscal_year) AS worst_year
FROM years
GROUP BY entity, streak
