-- Each damage line of an order with a tariff, priced by the lowest tariff line id with the
-- same tariff, numerically equal quantity and identical combined code.
WITH tl AS (
  SELECT t.id, t.tariff_id, t.quantity,
         coalesce(c1.code, '') || '|' || coalesce(c2.code, '') || '|' || coalesce(c3.code, '') || '|'
           || coalesce(c4.code, '') || '|' || CAST(CAST(trunc(t.length) AS BIGINT) AS VARCHAR)
           || ' x ' || CAST(CAST(trunc(t.width) AS BIGINT) AS VARCHAR) AS code
  FROM tariff_line t
  LEFT JOIN repair_code c1 ON c1.id = t.component_id
  LEFT JOIN repair_code c2 ON c2.id = t.location_id
  LEFT JOIN repair_code c3 ON c3.id = t.damage_type_id
  LEFT JOIN repair_code c4 ON c4.id = t.repair_type_id
), firsts AS (
  SELECT tariff_id, quantity, code, min(id) AS line_id FROM tl GROUP BY tariff_id, quantity, code
), d AS (
  SELECT d.id AS damage_id, d.order_id, o.tariff_id, d.quantity,
         c1.code || '|' || c2.code || '|' || c3.code || '|' || c4.code || '|'
           || coalesce(nullif(d.length, ''), '0') || ' x ' || coalesce(nullif(d.width, ''), '0') AS code
  FROM damage d
  JOIN repair_order o ON o.id = d.order_id AND o.tariff_id IS NOT NULL
  LEFT JOIN repair_code c1 ON c1.id = d.component_id
  LEFT JOIN repair_code c2 ON c2.id = d.location_id
  LEFT JOIN repair_code c3 ON c3.id = d.damage_type_id
  LEFT JOIN repair_code c4 ON c4.id = d.repair_type_id
)
SELECT d.damage_id, d.order_id, f.line_id AS tariff_line_id, d.quantity, t.repair_code, t.sts,
       t.material_price, t.tax_ids
FROM d
JOIN firsts f ON f.tariff_id = d.tariff_id AND f.quantity = d.quantity AND f.code = d.code
JOIN tariff_line t ON t.id = f.line_id
