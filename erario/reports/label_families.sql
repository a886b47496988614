WITH RECURSIVE labels AS (
    SELECT codigo, count(*) AS uses,
        trim(regexp_replace(lower(concepto[instr(concepto, ')') + 1:]), '[\s\v\x85\pZ]+', ' ', 'g')) AS label
    FROM expenditure_lines
    WHERE label <> ''
    GROUP BY ALL
), alphabet AS (
    SELECT string_agg(DISTINCT letter, '') AS letters FROM (SELECT unnest(string_split(label, '')) AS letter FROM labels)
), recoded AS (
    -- DuckDB counts edits in bytes, so each character first gets a one-byte stand-in.
    SELECT codigo, label, array_to_string([chr(instr(letters, c)::INT) FOR c IN string_split(label, '')], '') AS bytes
    FROM (SELECT *, (SELECT letters FROM alphabet) AS letters FROM labels)
), links AS (
    SELECT codigo, a.label AS member, b.label AS neighbour
    FROM recoded a JOIN recoded b USING (codigo)
    WHERE levenshtein(a.bytes, b.bytes) <= 2
), families AS (
    SELECT codigo, label, label AS member FROM labels
    UNION
    SELECT codigo, label, neighbour FROM families JOIN links USING (codigo, member)
)
SELECT l.codigo, l.label, l.uses, first(m.label ORDER BY m.uses DESC, m.label) AS standard_label,
    count(*) AS family_size
FROM labels l
JOIN families f USING (codigo, label)
JOIN labels m ON m.codigo = f.codigo AND m.label = f.member
GROUP BY ALL
