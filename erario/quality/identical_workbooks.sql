-- uses: file_catalog
SELECT doc_id, dataset, entity, fiscal_year,
    first(doc_id) OVER (PARTITION BY content ORDER BY workbooks.modified_at, doc_id) AS first_doc_id,
    count(*) OVER (PARTITION BY content) AS copies,
    count(DISTINCT fiscal_year) OVER (PARTITION BY content) > 1 AS spans_years
FROM file_catalog JOIN workbooks USING (doc_id)
WHERE octet_length(content) > 0
QUALIFY copies > 1
