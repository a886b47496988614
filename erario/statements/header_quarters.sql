-- uses: trimmed_cells, month_numbers
SELECT doc_id, row_idx, col_idx,
    try_cast(nullif(found.y, '0000') || '-' || month_number || '-' || found.d AS DATE) AS full_date,
    coalesce(found.y || '_Q' || ((month_number + 2) // 3), 'unknown') AS year_quarter
FROM (
    SELECT *, regexp_extract(lower(cell), '(\d\d?) de ([\pL\pN_]+)(?: de)? (\d{4})', ['d', 'm', 'y']) AS found
    FROM trimmed_cells
    WHERE row_idx BETWEEN 0 AND 7
)
LEFT JOIN month_numbers ON month_name = found.m
