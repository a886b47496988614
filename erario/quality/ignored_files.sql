-- uses: file_catalog
SELECT doc_id, entity, dataset AS folder_dataset, CASE
    WHEN dataset IS NULL THEN 'outside_prefix'
    WHEN regexp_extract(lower(doc_id), '/([^/]*)\d{4}\.xlsx$', 1) IN (SELECT lower(stem) FROM statement_names)
        THEN 'other_statement'
    ELSE 'bad_name' END AS reason
FROM (SELECT doc_id, split_part(doc_id, '/', 1) AS entity FROM workbooks ANTI JOIN file_catalog USING (doc_id))
LEFT JOIN statement_names ON starts_with(doc_id, entity || '/' || folder)
