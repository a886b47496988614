-- uses: expenditure_section_rows
SELECT doc_id,
    translate(to_base64(unhex(sha256(array_to_string(
        [strlen(part) || ':' || part FOR part IN [dataset, entity, fiscal_year::TEXT, seccion, codigo]], ':')))),
        '+/=', '-_') AS surrogate_key,
    codigo, cells[2] AS concepto, amount_at[2] AS aprobado, amount_at[3] AS ampliaciones_reducciones,
    amount_at[4] AS modificado, amount_at[5] AS devengado, amount_at[6] AS pagado, amount_at[7] AS subejercicio,
    make_date(fiscal_year, 12, 31) AS fecha, 'CP' AS cuarto, seccion, entity, fiscal_year
FROM expenditure_section_rows
WHERE width >= 8 AND codigo IS NOT NULL AND row_idx = kept_row
