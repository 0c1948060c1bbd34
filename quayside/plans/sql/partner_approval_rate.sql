-- Estimate lines and value per customer, and the approved share.
SELECT o.partner_id, count(*) AS lines, count(*) FILTER (WHERE e.approved) AS approved_lines,
       (count(*) FILTER (WHERE e.approved)) / count(*) AS line_share,
       CAST(sum(e.labour_price + e.material_price) AS DECIMAL(28,2)) AS value,
       CAST(coalesce(sum(e.labour_price + e.material_price) FILTER (WHERE e.approved), 0) AS DECIMAL(28,2)) AS approved_value,
       CASE WHEN sum(e.labour_price + e.material_price) <> 0 THEN
         CAST(coalesce(sum(e.labour_price + e.material_price) FILTER (WHERE e.approved), 0) AS DOUBLE)
         / CAST(sum(e.labour_price + e.material_price) AS DOUBLE) END AS value_share
FROM estimate e JOIN repair_order o ON o.id = e.order_id GROUP BY o.partner_id
