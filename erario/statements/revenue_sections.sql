-- uses: trimmed_cells
WITH words AS (
    SELECT doc_id, row_idx, col_idx, regexp_replace(lower(trimmed), '[\s\v\x85\pZ]+', ' ', 'g') AS text
    FROM trimmed_cells
    WHERE dataset = 'revenue' AND col_idx < 8
), starts AS (
    SELECT doc_id,
        min(row_idx) FILTER (regexp_matches(text, 'transferencias federales etiquetadas[:.]?$')) AS title_row,
        coalesce(title_row, min(row_idx) FILTER (col_idx < 6 AND text = 'ii.')) AS start_row
    FROM words
    GROUP BY doc_id
), ends AS (
    SELECT doc_id, min(row_idx) AS end_row
    FROM words JOIN starts USING (doc_id)
    WHERE row_idx > start_row AND contains(text, 'derivados de financiamientos')
    GROUP BY doc_id
)
SELECT doc_id,
    CASE WHEN title_row IS NOT NULL THEN 'title' WHEN start_row IS NOT NULL THEN 'roman' ELSE 'none' END AS marker,
    start_row, end_row,
    count(*) FILTER (row_idx >= 7 AND coalesce(row_idx < start_row, true)) AS rows_i,
    count(*) FILTER (row_idx > start_row AND coalesce(row_idx < end_row, true)) AS rows_ii
FROM sheet_rows LEFT JOIN starts USING (doc_id) LEFT JOIN ends USING (doc_id)
WHERE dataset = 'revenue'
GROUP BY ALL
