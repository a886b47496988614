-- uses: revenue_outline
WITH collected AS (
    SELECT doc_id, row_idx, if(abs(recaudado) >= 1e28 AND isfinite(recaudado), recaudado, 0) AS excess,
        try_cast((recaudado - excess)::TEXT AS DECIMAL(30, 2)) AS cents
    FROM revenue_statement
)
SELECT o.doc_id, heading_row, seccion, heading_key, count(*) AS details, h.cents::DOUBLE + h.excess AS printed,
    coalesce(sum(d.cents), 0)::DOUBLE + sum(d.excess) AS summed,
    (h.cents - coalesce(sum(d.cents), 0))::DOUBLE + (h.excess - sum(d.excess)) AS gap, abs(gap) <= 1 AS agrees
FROM revenue_outline o
JOIN collected d ON d.doc_id = o.doc_id AND d.row_idx = o.row_idx
JOIN collected h ON h.doc_id = o.doc_id AND h.row_idx = heading_row
WHERE letter_matches
GROUP BY o.doc_id, heading_row, seccion, heading_key, h.cents, h.excess
