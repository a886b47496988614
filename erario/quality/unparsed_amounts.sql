-- uses: coded_rows, revenue_read_rows
SELECT dataset, regexp_replace(trimmed, '\d([\d,.]*\d)?', '9', 'g') AS shape, count(*) AS cell_count,
    count(DISTINCT doc_id) AS sheet_count, count(DISTINCT entity) AS entity_count, min(trimmed) AS example
FROM (
    SELECT doc_id, row_idx, unnest(positions) AS col_idx FROM coded_rows WHERE row_idx = kept_row
    UNION ALL
    SELECT doc_id, row_idx, unnest(positions) FROM revenue_read_rows WHERE dropped IS NULL
)
JOIN parsed_cells USING (doc_id, row_idx, col_idx)
WHERE trimmed <> '' AND amount IS NULL
GROUP BY ALL
