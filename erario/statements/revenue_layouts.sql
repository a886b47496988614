-- uses: revenue_section_rows, revenue_label_columns
WITH filled AS (
    SELECT doc_id, seccion, label_col, col_idx, 5 * count(amount_at[col_idx]) >= count(*) AS is_candidate
    FROM (
        SELECT *, unnest(range(label_col + 1, label_col + 11))::INT AS col_idx
        FROM revenue_section_rows JOIN revenue_label_columns USING (doc_id)
    )
    GROUP BY ALL
), judged AS (
    SELECT doc_id, seccion, label_col, list(col_idx ORDER BY col_idx) FILTER (is_candidate) AS candidates,
        CASE WHEN len(candidates) >= 6 THEN 'detected' WHEN candidates[-1] > label_col + 6 THEN 'rejected'
            ELSE 'assumed' END AS outcome
    FROM filled
    GROUP BY doc_id, seccion, label_col
)
SELECT *,
    CASE outcome WHEN 'detected' THEN candidates[:6]
        WHEN 'assumed' THEN range(label_col + 1, label_col + 7)::INT[] END AS positions,
    bool_or(outcome = 'rejected') OVER (PARTITION BY doc_id) AS sheet_rejected
FROM judged
