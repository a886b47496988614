-- uses: revenue_in_force
SELECT * FROM revenue_in_force WHERE clave_primaria IS NOT NULL AND concepto NOT ILIKE '%total%'
