-- uses: expenditure_in_force
SELECT fiscal_year, codigo[1] AS chapter,
    row_number() OVER (PARTITION BY fiscal_year, codigo[1]
        ORDER BY modificado_cents - devengado_cents DESC, entity, seccion, codigo)::INT AS place,
    entity, seccion, codigo, concepto, modificado, (modificado_cents - devengado_cents)::DOUBLE AS unspent
FROM expenditure_in_force
WHERE modificado_cents > devengado_cents
QUALIFY place <= 10
