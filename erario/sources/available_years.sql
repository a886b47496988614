-- uses: file_resolve
SELECT dataset, entity, string_agg(fiscal_year, ',' ORDER BY fiscal_year) AS years,
    min(fiscal_year) AS first_year, max(fiscal_year) AS latest_year, count(*)::INT AS year_count,
    latest_year - first_year + 1 - year_count AS missing_years
FROM file_resolve
GROUP BY dataset, entity
