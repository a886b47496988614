-- uses: revenue_layouts
SELECT doc_id, seccion, label_col, array_to_string(positions, ',') AS amount_cols, outcome FROM revenue_layouts
