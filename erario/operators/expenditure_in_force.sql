SELECT * REPLACE (
        CASE WHEN isfinite(aprobado) THEN aprobado END AS aprobado,
        CASE WHEN isfinite(ampliaciones_reducciones) THEN ampliaciones_reducciones END AS ampliaciones_reducciones,
        CASE WHEN isfinite(modificado) THEN modificado END AS modificado,
        CASE WHEN isfinite(devengado) THEN devengado END AS devengado,
        CASE WHEN isfinite(pagado) THEN pagado END AS pagado,
        CASE WHEN isfinite(subejercicio) THEN subejercicio END AS subejercicio
    ),
    try_cast(aprobado::TEXT AS DECIMAL(30, 2)) AS aprobado_cents,
    try_cast(ampliaciones_reducciones::TEXT AS DECIMAL(30, 2)) AS ampliaciones_reducciones_cents,
    try_cast(modificado::TEXT AS DECIMAL(30, 2)) AS modificado_cents,
    try_cast(devengado::TEXT AS DECIMAL(30, 2)) AS devengado_cents,
    try_cast(pagado::TEXT AS DECIMAL(30, 2)) AS pagado_cents,
    try_cast(subejercicio::TEXT AS DECIMAL(30, 2)) AS subejercicio_cents
FROM expenditure_lines
QUALIFY load_id = max(load_id) OVER (PARTITION BY entity, fiscal_year)
