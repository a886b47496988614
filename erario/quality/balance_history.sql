-- uses: balance_statement
WITH filings AS (
    SELECT max(doc_id) AS doc_id, received_at, row_number() OVER timeline AS position,
        lead(received_at) OVER timeline AS next_at
    FROM sheet_rows SEMI JOIN balance_statement USING (doc_id)
    GROUP BY entity, fiscal_year, received_at
    WINDOW timeline AS (PARTITION BY entity, fiscal_year ORDER BY received_at)
)
SELECT entity, fiscal_year, concept, type, min(received_at) AS valid_from,
    last(next_at ORDER BY position) AS valid_to, amount, first(doc_id ORDER BY position) AS doc_id, count(*) AS filings
FROM (
    SELECT *, position - row_number() OVER (
        PARTITION BY entity, fiscal_year, concept, type, amount ORDER BY position) AS run
    FROM balance_statement JOIN filings USING (doc_id)
)
GROUP BY entity, fiscal_year, concept, type, amount, run
