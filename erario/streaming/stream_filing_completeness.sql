-- uses: routed_records
SELECT entity, try_cast(object_key[-9:-6] AS INT) AS fiscal_year,
    min(sent_at) FILTER (dataset = 'balance') AS balance_at,
    min(sent_at) FILTER (dataset = 'expenditure') AS expenditure_at,
    min(sent_at) FILTER (dataset = 'revenue') AS revenue_at,
    CASE WHEN count(DISTINCT dataset) = 3 THEN greatest(balance_at, expenditure_at, revenue_at) END AS complete_at
FROM routed_records
WHERE entity IS NOT NULL AND regexp_matches(lower(object_key), '/' || lower(stem) || '\d{4}\.xlsx$')
GROUP BY entity, fiscal_year
