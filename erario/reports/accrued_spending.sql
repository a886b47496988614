-- uses: expenditure_in_force
SELECT entity, fiscal_year, coalesce(sum(devengado_cents), 0) AS cents FROM expenditure_in_force GROUP BY ALL
