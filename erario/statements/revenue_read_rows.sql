-- uses: revenue_layouts
SELECT r.*, label_col, positions, [amount_at[p] FOR p IN positions] AS amounts,
    CASE WHEN trimmed NOT IN ('', 'nan', 'None') THEN trimmed END AS concepto,
    CASE WHEN concepto IS NULL AND list_count(amounts) = 0 THEN 'blank'
        WHEN regexp_matches(concepto, '^\([A-Z][\s\v\x85\pZ]*=') THEN 'formula'
        WHEN lower(concepto) = 'ingresos de libre disposición' AND list_count(amounts) = 0 THEN 'caption'
    END AS dropped
FROM revenue_section_rows r
JOIN revenue_layouts USING (doc_id, seccion)
LEFT JOIN trimmed_cells c ON c.doc_id = r.doc_id AND c.row_idx = r.row_idx AND c.col_idx = label_col
WHERE NOT sheet_rejected
