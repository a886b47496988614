-- uses: parsed_cells
SELECT doc_id, row_idx, col_idx, normalized, amount FROM parsed_cells
