-- uses: trimmed_cells
SELECT * EXCLUDE (digits),
    CASE WHEN regexp_full_match(digits, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(digits AS DOUBLE))
        THEN try_cast(digits AS DOUBLE) + 0.0 END AS amount
FROM (
    SELECT *,
        CASE WHEN lower(trimmed) NOT IN ('', 'nan') THEN regexp_replace(
            regexp_replace(replace(trimmed, chr(8722), '-'), '(?s)^\([\s\v\x85\pZ]*(.*?)[\s\v\x85\pZ]*\)$', '-\1'),
            '(?s)^([^-].*?)[\s\v\x85\pZ]*-$', '-\1') END AS normalized,
        regexp_replace(regexp_replace(normalized, '[\xa0\x{202f} $,]', '', 'g'),
            '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS digits
    FROM trimmed_cells
)
