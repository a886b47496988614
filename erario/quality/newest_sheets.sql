SELECT doc_id, dataset, entity, fiscal_year, max(len(cells))::INT AS width
FROM sheet_rows
GROUP BY doc_id, dataset, entity, fiscal_year, received_at
QUALIFY row_number() OVER (PARTITION BY dataset, entity, fiscal_year ORDER BY received_at DESC, doc_id DESC) = 1
