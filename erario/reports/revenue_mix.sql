-- uses: revenue_headings
SELECT entity, fiscal_year, seccion, clave_primaria, planned::DOUBLE AS estimado, collected::DOUBLE AS recaudado,
    CASE WHEN planned > 0 THEN collected / planned END AS collection_rate,
    CASE WHEN sum(collected) OVER filing > 0 THEN collected / sum(collected) OVER filing END AS share,
    CASE WHEN sum(collected) OVER filing > 0
        THEN sum(if(seccion = 'II', collected, 0)) OVER filing / sum(collected) OVER filing END AS earmarked_share
FROM (
    SELECT entity, fiscal_year, seccion, clave_primaria, coalesce(sum(estimado_cents), 0) AS planned,
        coalesce(sum(recaudado_cents), 0) AS collected
    FROM revenue_headings
    GROUP BY ALL
)
WINDOW filing AS (PARTITION BY entity, fiscal_year)
