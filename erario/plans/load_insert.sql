WITH RECURSIVE offers AS (
    SELECT batch_id, list(surrogate_key) AS claimed, row_number() OVER (ORDER BY batch_id) AS turn
    FROM balance_batches
    GROUP BY batch_id
    HAVING count(DISTINCT surrogate_key) = count(*)
        AND NOT bool_or(surrogate_key IN (SELECT surrogate_key FROM balance_lines))
), turns AS (
    SELECT 0::BIGINT AS turn, []::TEXT[] AS taken, NULL::BIGINT AS accepted
    UNION ALL
    SELECT offers.turn, if(list_has_any(taken, claimed), taken, taken || claimed),
        if(list_has_any(taken, claimed), NULL, batch_id)
    FROM turns JOIN offers ON offers.turn = turns.turn + 1
)
SELECT * EXCLUDE (load_id) FROM balance_lines
UNION ALL
SELECT * EXCLUDE (batch_id) FROM balance_batches SEMI JOIN turns ON batch_id = accepted
