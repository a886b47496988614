SELECT * REPLACE (
        CASE WHEN isfinite(estimado) THEN estimado END AS estimado,
        CASE WHEN isfinite(ampliaciones_reducciones) THEN ampliaciones_reducciones END AS ampliaciones_reducciones,
        CASE WHEN isfinite(modificado) THEN modificado END AS modificado,
        CASE WHEN isfinite(devengado) THEN devengado END AS devengado,
        CASE WHEN isfinite(recaudado) THEN recaudado END AS recaudado,
        CASE WHEN isfinite(diferencia) THEN diferencia END AS diferencia
    ),
    try_cast(estimado::TEXT AS DECIMAL(30, 2)) AS estimado_cents,
    try_cast(ampliaciones_reducciones::TEXT AS DECIMAL(30, 2)) AS ampliaciones_reducciones_cents,
    try_cast(modificado::TEXT AS DECIMAL(30, 2)) AS modificado_cents,
    try_cast(devengado::TEXT AS DECIMAL(30, 2)) AS devengado_cents,
    try_cast(recaudado::TEXT AS DECIMAL(30, 2)) AS recaudado_cents,
    try_cast(diferencia::TEXT AS DECIMAL(30, 2)) AS diferencia_cents
FROM revenue_lines
QUALIFY load_id = max(load_id) OVER (PARTITION BY entity, fiscal_year)
