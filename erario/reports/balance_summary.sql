-- uses: balance_in_force
SELECT entity, fiscal_year, type, a::DOUBLE AS revenue, a3::DOUBLE AS net_financing, b::DOUBLE AS spending,
    c::DOUBLE AS carry_over, e::DOUBLE AS interest, (a + a3 - b + c)::DOUBLE AS balance,
    (a + a3 - b + c + e)::DOUBLE AS primary_balance, CASE WHEN a > 0 THEN (e + g) / a END AS debt_service_ratio
FROM (
    SELECT entity, fiscal_year, type,
        coalesce(sum(amount_cents) FILTER (concept IN ('A1', 'A2')), 0) AS a,
        coalesce(sum(amount_cents) FILTER (concept = 'A3'), 0) AS a3,
        coalesce(sum(amount_cents) FILTER (concept IN ('B1', 'B2')), 0) AS b,
        coalesce(sum(amount_cents) FILTER (concept IN ('C1', 'C2')), 0) AS c,
        coalesce(sum(amount_cents) FILTER (concept IN ('E1', 'E2')), 0) AS e,
        coalesce(sum(amount_cents) FILTER (concept IN ('G1', 'G2')), 0) AS g
    FROM balance_in_force
    GROUP BY ALL
)
