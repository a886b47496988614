-- uses: coded_rows
SELECT d.doc_id, d.row_idx, col_idx, d.dataset, d.code, d.kept_row,
    k.amount_at[col_idx] AS kept_amount, d.amount_at[col_idx] AS dropped_amount
FROM (SELECT *, unnest(positions) AS col_idx FROM coded_rows WHERE row_idx > kept_row) d
JOIN coded_rows k ON k.doc_id = d.doc_id AND k.row_idx = d.kept_row
WHERE NOT (d.dataset = 'balance' AND regexp_matches(d.cells[2], '^...\d'))
    AND ((kept_amount IS NULL) <> (dropped_amount IS NULL) OR abs(kept_amount - dropped_amount) > 0.005)
