-- Stored estimate lines re-matched against today's tariff lines; approval kept.
WITH tl AS (
  SELECT t.id, t.tariff_id, t.quantity, t.repair_code, t.sts, t.material_price, t.tax_ids,
         coalesce(c1.code, '') || '|' || coalesce(c2.code, '') || '|' || coalesce(c3.code, '') || '|'
           || coalesce(c4.code, '') || '|' || CAST(CAST(trunc(t.length) AS BIGINT) AS VARCHAR)
           || ' x ' || CAST(CAST(trunc(t.width) AS BIGINT) AS VARCHAR) AS code
  FROM tariff_line t
  LEFT JOIN repair_code c1 ON c1.id = t.component_id LEFT JOIN repair_code c2 ON c2.id = t.location_id
  LEFT JOIN repair_code c3 ON c3.id = t.damage_type_id LEFT JOIN repair_code c4 ON c4.id = t.repair_type_id
), firsts AS (SELECT tariff_id, quantity, code, min(id) AS line_id FROM tl GROUP BY ALL),
d AS (
  SELECT d.id AS damage_id, o.tariff_id, d.quantity,
         c1.code || '|' || c2.code || '|' || c3.code || '|' || c4.code || '|'
           || coalesce(nullif(d.length, ''), '0') || ' x ' || coalesce(nullif(d.width, ''), '0') AS code
  FROM damage d JOIN repair_order o ON o.id = d.order_id AND o.tariff_id IS NOT NULL
  LEFT JOIN repair_code c1 ON c1.id = d.component_id LEFT JOIN repair_code c2 ON c2.id = d.location_id
  LEFT JOIN repair_code c3 ON c3.id = d.damage_type_id LEFT JOIN repair_code c4 ON c4.id = d.repair_type_id
), hit AS (
  SELECT d.damage_id, d.quantity, tl.id AS line_id, tl.repair_code, tl.sts, tl.tax_ids,
         CAST(round(tl.material_price, 2) AS DECIMAL(18,2)) AS material,
         CAST(round(tl.sts * h.sts_value, 2) AS DECIMAL(18,2)) AS labour
  FROM d JOIN firsts f ON f.tariff_id = d.tariff_id AND f.quantity = d.quantity AND f.code = d.code
  JOIN tl ON tl.id = f.line_id LEFT JOIN tariff h ON h.id = d.tariff_id
), r AS (
  SELECT e.id AS estimate_id, e.damage_id,
         CASE WHEN hit.damage_id IS NOT NULL THEN hit.line_id ELSE e.tariff_line_id END AS tariff_line_id,
         CASE WHEN hit.damage_id IS NOT NULL THEN hit.quantity ELSE e.quantity END AS quantity,
         CASE WHEN hit.damage_id IS NOT NULL THEN hit.repair_code ELSE e.repair_code END AS repair_code,
         CASE WHEN hit.damage_id IS NOT NULL THEN hit.sts ELSE e.sts END AS sts,
         CASE WHEN hit.damage_id IS NOT NULL THEN hit.labour ELSE e.labour_price END AS labour_price,
         CASE WHEN hit.damage_id IS NOT NULL THEN hit.material ELSE e.material_price END AS material_price,
         CASE WHEN hit.damage_id IS NOT NULL THEN hit.tax_ids ELSE e.tax_ids END AS tax_ids,
         e.approved, e.tariff_line_id AS o1, e.quantity AS o2, e.repair_code AS o3, e.sts AS o4,
         e.labour_price AS o5, e.material_price AS o6, e.tax_ids AS o7
  FROM estimate e JOIN damage dm ON dm.id = e.damage_id LEFT JOIN hit ON hit.damage_id = e.damage_id
)
SELECT estimate_id, damage_id, tariff_line_id, quantity, repair_code, sts, labour_price, material_price, tax_ids,
       approved,
       tariff_line_id IS DISTINCT FROM o1 OR quantity IS DISTINCT FROM o2 OR repair_code IS DISTINCT FROM o3
       OR sts IS DISTINCT FROM o4 OR labour_price IS DISTINCT FROM o5 OR material_price IS DISTINCT FROM o6
       OR tax_ids IS DISTINCT FROM o7 AS changed
FROM r
