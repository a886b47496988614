-- uses: parsed_rows, revenue_sections
SELECT *, CASE WHEN row_idx >= 7 AND coalesce(row_idx < start_row, true) THEN 'I'
    WHEN row_idx > start_row AND coalesce(row_idx < end_row, true) THEN 'II' END AS seccion
FROM parsed_rows JOIN revenue_sections USING (doc_id)
WHERE seccion IS NOT NULL
