-- uses: trimmed_cells
SELECT doc_id, row_idx, col_idx,
    nullif(regexp_extract(cell, '^(A3|[ABCEFG][12])\.', 1), '') AS concept,
    CASE WHEN concept IS NULL THEN cell ELSE regexp_extract(cell, '^...[\s\v\x85\pZ]*([^\n]*)', 1) END AS sublabel,
    upper(nullif(regexp_extract(trimmed, '^([A-Za-z]\d+)\)', 1), '')) AS codigo,
    nullif(regexp_extract(trimmed, '^[A-Z]\.'), '') AS clave_primaria,
    nullif(regexp_extract(trimmed, '^([a-z]\d+)\)', 1), '') AS clave_secundaria
FROM trimmed_cells
WHERE coalesce(concept, codigo, clave_primaria, clave_secundaria) IS NOT NULL
