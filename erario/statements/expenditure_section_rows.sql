-- uses: parsed_rows, expenditure_sections, label_codes
SELECT r.*, codigo, clave_primaria, min(row_idx) OVER (PARTITION BY doc_id, seccion, codigo) AS kept_row
FROM (
    SELECT *, CASE WHEN row_idx >= 8 AND row_idx < marker_row THEN 'I'
        WHEN row_idx > marker_row AND row_idx < end_row THEN 'II' END AS seccion
    FROM parsed_rows JOIN expenditure_sections USING (doc_id)
) r
LEFT JOIN (SELECT * FROM label_codes WHERE col_idx = 1) USING (doc_id, row_idx)
WHERE seccion IS NOT NULL
