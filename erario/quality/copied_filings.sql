-- uses: newest_sheets, parsed_cells
WITH figures AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (
        SELECT DISTINCT doc_id, floor(abs(amount)) AS figure
        FROM parsed_cells SEMI JOIN newest_sheets USING (doc_id)
        WHERE dataset = 'expenditure' AND abs(amount) >= 1000
    )
    QUALIFY size >= 10
)
SELECT a.doc_id AS doc_a, b.doc_id AS doc_b, count(*) AS shared_figures,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM figures a JOIN figures b ON a.figure = b.figure AND a.doc_id < b.doc_id
GROUP BY a.doc_id, b.doc_id, a.size, b.size
HAVING similarity >= 0.5
