-- uses: expenditure_in_force
SELECT (4 - bit_count(grouping(fiscal_year, entity, seccion, chapter)))::INT AS level,
    fiscal_year, entity, seccion, chapter, count(*) AS lines,
    coalesce(sum(aprobado_cents), 0)::DOUBLE AS aprobado, coalesce(sum(modificado_cents), 0)::DOUBLE AS modificado,
    coalesce(sum(devengado_cents), 0)::DOUBLE AS devengado, coalesce(sum(pagado_cents), 0)::DOUBLE AS pagado,
    CASE WHEN sum(modificado_cents) > 0 THEN coalesce(sum(devengado_cents), 0) / sum(modificado_cents)
        END AS execution_rate,
    (coalesce(sum(devengado_cents), 0) - coalesce(sum(pagado_cents), 0))::DOUBLE AS unpaid
FROM (SELECT *, codigo[1] AS chapter FROM expenditure_in_force)
GROUP BY ROLLUP (fiscal_year, entity, seccion, chapter)
