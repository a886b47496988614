-- uses: revenue_statement
SELECT d.doc_id, d.row_idx, d.seccion, d.clave_secundaria, h.row_idx AS heading_row,
    h.clave_primaria AS heading_key, h.concepto AS heading_label, d.recaudado,
    d.recaudado / nullif(h.recaudado, 0) AS heading_share,
    coalesce(upper(d.clave_secundaria[1]) = h.clave_primaria[1], false) AS letter_matches
FROM revenue_statement d
ASOF LEFT JOIN (SELECT * FROM revenue_statement WHERE clave_primaria IS NOT NULL) h
    ON h.doc_id = d.doc_id AND h.seccion = d.seccion AND d.row_idx > h.row_idx
WHERE d.clave_secundaria IS NOT NULL
