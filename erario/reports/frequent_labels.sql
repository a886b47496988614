-- uses: label_cells
SELECT dataset, label, count(*) AS estimate, sum(count(*)) OVER (PARTITION BY dataset)::BIGINT AS label_cells
FROM label_cells cells
GROUP BY dataset, label
QUALIFY estimate >= 0.004 * label_cells
