-- uses: expenditure_in_force
WITH shares AS (
    SELECT entity, fiscal_year, seccion, codigo, devengado,
        devengado / sum(devengado) OVER (PARTITION BY entity, fiscal_year) AS share
    FROM expenditure_in_force
    WHERE devengado > 0
), centred AS (
    SELECT *, ln(share) - median(ln(share)) OVER (PARTITION BY seccion, codigo) AS off FROM shares
)
SELECT * EXCLUDE (off), count(*) OVER code AS peers, 0.6745 * off / median(abs(off)) OVER code AS score
FROM centred
WINDOW code AS (PARTITION BY seccion, codigo)
QUALIFY peers >= 5 AND median(abs(off)) OVER code > 0.000001 AND abs(score) > 3.5
