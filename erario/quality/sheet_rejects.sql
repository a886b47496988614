-- uses: expenditure_sections, revenue_layouts
SELECT * FROM (
    SELECT doc_id, dataset, entity, fiscal_year, CASE
        WHEN dataset = 'balance' AND width <> 5 OR dataset = 'expenditure' AND width < 8 THEN 'bad_width'
        WHEN doc_id IN (SELECT doc_id FROM expenditure_sections WHERE marker_row IS NULL) THEN 'no_marker'
        WHEN doc_id IN (SELECT doc_id FROM revenue_layouts WHERE sheet_rejected) THEN 'amount_columns' END AS reason
    FROM (SELECT DISTINCT doc_id, dataset, entity, fiscal_year, width FROM parsed_rows)
)
WHERE reason IS NOT NULL
