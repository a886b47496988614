-- uses: newest_sheets, balance_statement, expenditure_statement, revenue_statement, balance_in_force, expenditure_in_force, revenue_in_force
WITH offered AS (
    SELECT dataset, entity, fiscal_year, concept, try_cast(accrued::TEXT AS DECIMAL(30, 2)) AS cents
    FROM (
        SELECT doc_id, if(type = 'devengado', concept, NULL) AS concept, amount AS accrued FROM balance_statement
        UNION ALL
        SELECT doc_id, 'B' || list_position(['I', 'II'], seccion), devengado FROM expenditure_statement
        UNION ALL
        SELECT doc_id,
            if(clave_primaria IS NOT NULL AND concepto NOT ILIKE '%total%', 'A' || list_position(['I', 'II'], seccion), NULL),
            devengado
        FROM revenue_statement
    ) JOIN newest_sheets USING (doc_id)
), agreeing AS (
    SELECT entity, fiscal_year, concept FROM offered WHERE concept IN ('A1', 'A2', 'B1', 'B2')
    GROUP BY ALL
    HAVING abs(sum(cents) FILTER (dataset = 'balance') - sum(cents) FILTER (dataset <> 'balance')) <= 1
), outcomes AS (
    SELECT entity, fiscal_year, CASE
            WHEN sheets < 3 THEN 'incomplete'
            WHEN coalesce(productive, 0) < 3 THEN 'rejected'
            WHEN coalesce(agreed, 0) < 4 THEN 'unreconciled'
            ELSE 'loaded'
        END AS outcome
    FROM (SELECT entity, fiscal_year, count(*) AS sheets FROM newest_sheets GROUP BY ALL)
    NATURAL LEFT JOIN (SELECT entity, fiscal_year, count(DISTINCT dataset) AS productive FROM offered GROUP BY ALL)
    NATURAL LEFT JOIN (SELECT entity, fiscal_year, count(*) AS agreed FROM agreeing GROUP BY ALL)
), loaded AS (
    SELECT entity, fiscal_year FROM outcomes WHERE outcome = 'loaded'
), afterwards AS (
    SELECT dataset, entity, fiscal_year, cents FROM offered SEMI JOIN loaded USING (entity, fiscal_year)
    UNION ALL
    SELECT * FROM (
        SELECT 'balance', entity, fiscal_year, amount_cents FROM balance_in_force
        UNION ALL SELECT 'expenditure', entity, fiscal_year, devengado_cents FROM expenditure_in_force
        UNION ALL SELECT 'revenue', entity, fiscal_year, devengado_cents FROM revenue_in_force
    ) ANTI JOIN loaded USING (entity, fiscal_year)
)
SELECT entity, fiscal_year, coalesce(outcome, 'not_filed') AS outcome,
    count(*) FILTER (dataset = 'balance') AS balance_rows,
    count(*) FILTER (dataset = 'expenditure') AS expenditure_rows,
    count(*) FILTER (dataset = 'revenue') AS revenue_rows,
    (sum(cents) FILTER (dataset = 'expenditure'))::DOUBLE AS spending
FROM outcomes FULL JOIN afterwards USING (entity, fiscal_year)
GROUP BY ALL
