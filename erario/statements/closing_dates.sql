-- uses: month_numbers
WITH titles AS (
    SELECT doc_id, row_idx, regexp_extract(
        regexp_replace(lower(array_to_string([coalesce(c, 'nan') FOR c IN cells[:12]], ' ')),
            '[\s\v\x85\pZ]+', ' ', 'g'),
        'al (\d\d?) de ([\pL\pN_]+) de (\d{4})', ['d', 'm', 'y']) AS found
    FROM sheet_rows
    WHERE row_idx BETWEEN 0 AND 7
), dated AS (
    SELECT doc_id, row_idx AS date_row,
        try_cast(nullif(found.y, '0000') || '-' || coalesce(month_number, 12) || '-' || found.d AS DATE) AS header_date
    FROM titles LEFT JOIN month_numbers ON month_name = found.m
    WHERE found.y <> ''
    QUALIFY row_idx = min(row_idx) OVER (PARTITION BY doc_id)
)
SELECT *, coalesce(header_date, make_date(fiscal_year, 12, 31)) AS fecha,
    fecha <> make_date(fiscal_year, 12, 31) AS off_period
FROM (SELECT DISTINCT doc_id, dataset, entity, fiscal_year FROM sheet_rows)
LEFT JOIN dated USING (doc_id)
