-- uses: expenditure_in_force
SELECT fiscal_year, seccion, codigo[1] AS chapter, count(*) AS lines, count(DISTINCT entity) AS entity_count,
    coalesce(sum(modificado_cents), 0)::DOUBLE AS modificado, coalesce(sum(devengado_cents), 0)::DOUBLE AS devengado
FROM expenditure_in_force
GROUP BY ALL
