-- uses: parsed_cells
SELECT dataset, fiscal_year, regexp_replace(lower(trimmed), '[\s\v\x85\pZ]+', ' ', 'g') AS label
FROM parsed_cells
WHERE amount IS NULL AND regexp_matches(cell, '[A-Za-z]')
