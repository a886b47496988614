WITH marked AS (
    SELECT doc_id, row_idx, cells[2] AS label,
        min(row_idx) FILTER (regexp_matches(cells[2], '^[\s\v\x85\pZ]*II\.[\s\v\x85\pZ]*Gasto Etiquetado'))
            OVER (PARTITION BY doc_id) AS marker_row
    FROM sheet_rows
    WHERE dataset = 'expenditure'
), ends AS (
    SELECT doc_id, coalesce(
        min(row_idx) FILTER (row_idx > marker_row AND regexp_full_match(label, '[\s\v\x85\pZ]*')),
        max(row_idx) + 1) AS end_row
    FROM marked
    WHERE marker_row IS NOT NULL
    GROUP BY doc_id
)
SELECT doc_id, marker_row, end_row,
    count(*) FILTER (row_idx >= 8 AND row_idx < marker_row) AS rows_i,
    count(*) FILTER (row_idx > marker_row AND row_idx < end_row) AS rows_ii
FROM marked LEFT JOIN ends USING (doc_id)
GROUP BY ALL
