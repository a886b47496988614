-- uses: parsed_rows, label_codes
SELECT r.*, concept, sublabel, min(row_idx) OVER (PARTITION BY doc_id, concept) AS kept_row
FROM parsed_rows r JOIN label_codes USING (doc_id, row_idx)
WHERE dataset = 'balance' AND width = 5 AND col_idx = 1 AND concept IS NOT NULL
