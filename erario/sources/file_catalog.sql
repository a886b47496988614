-- uses: statement_names
SELECT doc_id, dataset, entity, try_cast(object_key[-9:-6] AS INT) AS fiscal_year,
    object_key = folder || stem || object_key[-9:-6] || '.xlsx' AS is_exact, size_bytes, modified_at
FROM (SELECT *, split_part(doc_id, '/', 1) AS entity, doc_id[length(entity) + 2:] AS object_key FROM workbooks)
JOIN statement_names ON starts_with(object_key, folder)
WHERE regexp_matches(lower(object_key), '/' || lower(stem) || '\d{4}\.xlsx$')
