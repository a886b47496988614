-- uses: newest_sheets, revenue_label_columns, revenue_sections
SELECT entity, fiscal_year, doc_id, width, label_col, marker, lag(fiscal_year) OVER years AS previous_year,
    CASE WHEN previous_year IS NOT NULL THEN concat_ws(',',
        CASE WHEN width <> lag(width) OVER years THEN 'width' END,
        CASE WHEN label_col <> lag(label_col) OVER years THEN 'label_col' END,
        CASE WHEN marker <> lag(marker) OVER years THEN 'marker' END) END AS changes
FROM newest_sheets JOIN revenue_label_columns USING (doc_id) JOIN revenue_sections USING (doc_id)
WINDOW years AS (PARTITION BY entity ORDER BY fiscal_year)
