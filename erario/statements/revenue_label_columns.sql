-- uses: label_codes
SELECT doc_id, coalesce(first(col_idx ORDER BY score DESC, col_idx), 0) AS label_col
FROM (SELECT DISTINCT doc_id FROM sheet_rows WHERE dataset = 'revenue')
LEFT JOIN (
    SELECT doc_id, col_idx, count(*) AS score
    FROM label_codes
    WHERE col_idx < 16 AND coalesce(clave_primaria, clave_secundaria) IS NOT NULL
    GROUP BY ALL
) USING (doc_id)
GROUP BY doc_id
