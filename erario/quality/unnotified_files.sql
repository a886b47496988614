-- uses: file_catalog, routed_records
SELECT doc_id, f.dataset, f.entity, fiscal_year, modified_at, max(sent_at) AS last_notified_at
FROM file_catalog f LEFT JOIN routed_records r ON doc_id = r.entity || '/' || object_key
GROUP BY ALL
HAVING count(*) FILTER (sent_at >= modified_at) = 0
