-- uses: accrued_spending
WITH RECURSIVE chains AS (
    SELECT DISTINCT entity AS member, entity AS body, [entity] AS path FROM accrued_spending
    UNION ALL
    SELECT member, parent.entity, list_append(path, parent.entity)
    FROM chains
    JOIN entities child ON child.entity = body
    JOIN entities parent ON parent.entity = child.parent_entity
    WHERE NOT list_contains(path, parent.entity)
)
SELECT body AS entity, fiscal_year, coalesce(sum(cents) FILTER (member = body), 0)::DOUBLE AS own_devengado,
    sum(cents)::DOUBLE AS group_devengado, count(*) AS filing_members, (max(len(path)) - 1)::INT AS depth
FROM chains JOIN accrued_spending ON accrued_spending.entity = member
GROUP BY body, fiscal_year
