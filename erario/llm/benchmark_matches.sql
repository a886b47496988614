WITH texts AS (
    SELECT doc_id, NULL AS item_id, true AS is_document, text FROM documents
    UNION ALL
    SELECT NULL, item_id, false, text FROM benchmark
), counted AS MATERIALIZED (
    SELECT doc_id, item_id, is_document, term, count(*) AS frequency
    FROM (
        SELECT *, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM texts
    )
    GROUP BY ALL
), postings AS (
    SELECT doc_id, term, frequency, sum(frequency) OVER (PARTITION BY doc_id) AS terms,
        count(*) OVER (PARTITION BY term) AS holders,
        (SELECT count(DISTINCT doc_id) FROM counted) AS all_documents,
        (SELECT sum(frequency) FROM counted WHERE is_document) AS all_terms
    FROM counted WHERE is_document
), scores AS (
    SELECT item_id, doc_id, sum(
        floor(1000 * ln((2 * all_documents + 2) / (2 * holders + 1)))::BIGINT
        * (1000000000 * frequency // (1000 * frequency + 20 * (50 + 50 * terms * all_documents // all_terms)))
    )::BIGINT AS score
    FROM postings JOIN (SELECT item_id, term FROM counted WHERE NOT is_document) USING (term)
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 50
