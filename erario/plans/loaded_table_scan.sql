SELECT * EXCLUDE (stated) REPLACE (
        CASE WHEN concepto NOT IN ('', 'nan', 'None') THEN concepto END AS concepto,
        CASE WHEN isfinite(estimado) THEN estimado END AS estimado,
        CASE WHEN isfinite(ampliaciones_reducciones) THEN ampliaciones_reducciones END AS ampliaciones_reducciones,
        CASE WHEN isfinite(modificado) THEN modificado END AS modificado,
        CASE WHEN isfinite(devengado) THEN devengado END AS devengado,
        CASE WHEN isfinite(recaudado) THEN recaudado END AS recaudado,
        CASE WHEN isfinite(diferencia) THEN diferencia END AS diferencia,
        coalesce(stated, make_date(fiscal_year, 12, 31)) AS fecha
    ),
    stated IS NULL AS date_repaired
FROM (
    SELECT *, CASE WHEN regexp_full_match(fecha, '\d{4}-\d\d-\d\d') AND fecha >= '0001'
        THEN try_cast(fecha AS DATE) END AS stated
    FROM revenue_lines
)
