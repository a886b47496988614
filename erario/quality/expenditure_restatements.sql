-- uses: expenditure_statement
WITH lines AS (
    SELECT doc_id AS sheet, seccion, codigo,
        [aprobado, ampliaciones_reducciones, modificado, devengado, pagado, subejercicio] AS amounts
    FROM expenditure_statement
), successions AS (
    SELECT doc_id, entity, fiscal_year,
        lag(doc_id) OVER (PARTITION BY entity, fiscal_year ORDER BY received_at, doc_id) AS previous_doc_id
    FROM (SELECT DISTINCT doc_id, entity, fiscal_year, received_at FROM sheet_rows)
    WHERE doc_id IN (SELECT sheet FROM lines)
    QUALIFY previous_doc_id IS NOT NULL
)
SELECT doc_id, seccion, codigo, entity, fiscal_year, previous_doc_id,
    CASE WHEN o.sheet IS NULL THEN 'added' WHEN n.sheet IS NULL THEN 'removed' ELSE 'restated' END AS change,
    CASE WHEN change = 'restated' THEN len([i FOR i IN range(1, 7)
        IF (o.amounts[i] IS NULL) <> (n.amounts[i] IS NULL) OR abs(o.amounts[i] - n.amounts[i]) > 0.005])::INT
    END AS amounts_changed,
    o.amounts[4] AS old_devengado, n.amounts[4] AS new_devengado
FROM (SELECT * FROM successions JOIN lines ON sheet = doc_id) n
FULL JOIN (SELECT * FROM successions JOIN lines ON sheet = previous_doc_id) o
    USING (doc_id, seccion, codigo, entity, fiscal_year, previous_doc_id)
WHERE amounts_changed IS DISTINCT FROM 0
