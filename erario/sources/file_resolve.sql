-- uses: file_catalog
SELECT dataset, entity, fiscal_year, doc_id, is_exact,
    count(*) OVER (PARTITION BY dataset, entity, fiscal_year) AS candidates
FROM file_catalog
QUALIFY row_number() OVER (PARTITION BY dataset, entity, fiscal_year ORDER BY is_exact DESC, doc_id) = 1
