-- uses: balance_coded_rows, expenditure_section_rows
SELECT doc_id, row_idx, dataset, concept AS code, kept_row, cells, amount_at, [2, 3, 4] AS positions
FROM balance_coded_rows
UNION ALL
SELECT doc_id, row_idx, dataset, codigo, kept_row, cells, amount_at, [2, 3, 4, 5, 6, 7]
FROM expenditure_section_rows
WHERE width >= 8 AND codigo IS NOT NULL
