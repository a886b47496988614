-- uses: revenue_read_rows, closing_dates
SELECT doc_id, row_idx,
    translate(to_base64(unhex(sha256(array_to_string(
        [strlen(part) || ':' || part FOR part IN [dataset, entity, fiscal_year::TEXT, seccion, row_idx::TEXT]], ':')))),
        '+/=', '-_') AS surrogate_key,
    concepto, amounts[1] AS estimado, amounts[2] AS ampliaciones_reducciones, amounts[3] AS modificado,
    amounts[4] AS devengado, amounts[5] AS recaudado, amounts[6] AS diferencia,
    nullif(regexp_extract(concepto, '^[A-Z]\.'), '') AS clave_primaria,
    nullif(regexp_extract(concepto, '^([a-z]\d+)\)', 1), '') AS clave_secundaria,
    fecha, 'CP' AS cuarto, seccion, entity, fiscal_year
FROM revenue_read_rows JOIN (SELECT doc_id, fecha FROM closing_dates) USING (doc_id)
WHERE dropped IS NULL
