-- uses: file_resolve
SELECT * FROM file_resolve QUALIFY fiscal_year = max(fiscal_year) OVER (PARTITION BY dataset, entity)
