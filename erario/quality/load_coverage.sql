-- uses: file_catalog
SELECT dataset, entity, fiscal_year, count(*) - count(load_id) AS files, count(DISTINCT load_id) AS loads,
    count(load_id) AS stored_rows,
    CASE WHEN loads = 0 THEN 'not_loaded' WHEN files = 0 THEN 'no_file' WHEN loads > 1 THEN 'loaded_repeatedly'
        ELSE 'loaded' END AS state
FROM (
    SELECT dataset, entity, fiscal_year, NULL::BIGINT AS load_id FROM file_catalog
    UNION ALL SELECT 'balance', entity, fiscal_year, load_id FROM balance_lines
    UNION ALL SELECT 'expenditure', entity, fiscal_year, load_id FROM expenditure_lines
    UNION ALL SELECT 'revenue', entity, fiscal_year, load_id FROM revenue_lines
)
GROUP BY dataset, entity, fiscal_year
