-- uses: expenditure_section_rows
WITH accrued AS (
    SELECT *, coalesce(codigo, clave_primaria)[1] AS chapter,
        if(abs(amount_at[5]) >= 1e28 AND isfinite(amount_at[5]), amount_at[5], 0) AS excess,
        try_cast((amount_at[5] - excess)::TEXT AS DECIMAL(30, 2)) AS cents
    FROM expenditure_section_rows
    WHERE width >= 8
)
SELECT doc_id, h.row_idx AS heading_row, seccion, chapter, count(*) AS lines, h.cents::DOUBLE + h.excess AS printed,
    coalesce(sum(l.cents), 0)::DOUBLE + sum(l.excess) AS summed,
    (h.cents - coalesce(sum(l.cents), 0))::DOUBLE + (h.excess - sum(l.excess)) AS gap, abs(gap) <= 1 AS agrees
FROM (SELECT * FROM accrued WHERE codigo IS NOT NULL AND row_idx = kept_row) l
ASOF JOIN (SELECT * FROM accrued WHERE clave_primaria IS NOT NULL) h USING (doc_id, seccion, chapter, row_idx)
GROUP BY doc_id, h.row_idx, seccion, chapter, h.cents, h.excess
