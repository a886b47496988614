-- uses: sheet_rejects, coded_rows, revenue_read_rows
SELECT * FROM (
    SELECT doc_id, row_idx, s.dataset, CASE
        WHEN rejects.reason IS NOT NULL THEN 'rejected_sheet'
        WHEN s.dataset <> 'balance' AND coalesce(e.seccion, r.seccion) IS NULL THEN 'outside_section'
        WHEN s.dataset = 'revenue' THEN r.dropped
        WHEN c.code IS NULL THEN 'no_code'
        WHEN c.kept_row < row_idx THEN 'repeated_code' END AS reason
    FROM sheet_rows s
    LEFT JOIN sheet_rejects rejects USING (doc_id)
    LEFT JOIN coded_rows c USING (doc_id, row_idx)
    LEFT JOIN expenditure_section_rows e USING (doc_id, row_idx)
    LEFT JOIN revenue_read_rows r USING (doc_id, row_idx)
    WHERE s.dataset IN ('balance', 'expenditure', 'revenue')
)
WHERE reason IS NOT NULL
