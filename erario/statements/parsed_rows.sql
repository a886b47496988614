-- uses: parsed_cells
SELECT r.*, a.amount_at, max(len(cells)) OVER (PARTITION BY doc_id)::INT AS width
FROM sheet_rows r
LEFT JOIN (
    SELECT doc_id, row_idx, map_from_entries(list((col_idx, amount))) AS amount_at FROM parsed_cells GROUP BY ALL
) a USING (doc_id, row_idx)
