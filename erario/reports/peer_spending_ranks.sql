-- uses: accrued_spending
SELECT *, count(*) OVER (PARTITION BY kind, fiscal_year) AS peers,
    rank() OVER (PARTITION BY kind, fiscal_year ORDER BY per_capita DESC) AS place,
    median(per_capita) OVER (PARTITION BY kind, fiscal_year) AS peer_median
FROM (
    SELECT entity, fiscal_year, kind, cents::DOUBLE AS devengado, devengado / population AS per_capita
    FROM accrued_spending JOIN entities USING (entity)
    WHERE kind IS NOT NULL AND population > 0
)
