SELECT entity, fiscal_year, seccion, codigo,
    translate(to_base64(unhex(sha256(array_to_string(
        [strlen(part) || ':' || part FOR part IN ['expenditure', entity, fiscal_year::TEXT, seccion, codigo]], ':')))),
        '+/=', '-_') AS surrogate_key,
    lines.surrogate_key AS old_key, load_id,
    count(*) OVER (PARTITION BY entity, fiscal_year, seccion, codigo) - 1 AS copies_removed
FROM expenditure_lines lines
QUALIFY load_id = max(load_id) OVER (PARTITION BY entity, fiscal_year)
