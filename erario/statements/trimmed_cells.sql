SELECT *, regexp_replace(cell, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS trimmed
FROM (
    SELECT * EXCLUDE (cells), (generate_subscripts(cells, 1) - 1)::INT AS col_idx, unnest(cells) AS cell
    FROM sheet_rows
)
WHERE cell IS NOT NULL
