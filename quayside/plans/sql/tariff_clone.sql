-- Lines of tariff 1 copied into 2 and of 2 into 3, skipping keys already on the target.
WITH pairs(source, target, pair_no) AS (VALUES (1, 2, 0), (2, 3, 1)),
k AS (
  SELECT t.*, coalesce(c1.code, '') || '|' || coalesce(c2.code, '') || '|' || coalesce(c3.code, '') || '|'
           || coalesce(c4.code, '') || '|' || CAST(CAST(trunc(t.length) AS BIGINT) AS VARCHAR)
           || ' x ' || CAST(CAST(trunc(t.width) AS BIGINT) AS VARCHAR) AS combined_code
  FROM tariff_line t
  LEFT JOIN repair_code c1 ON c1.id = t.component_id LEFT JOIN repair_code c2 ON c2.id = t.location_id
  LEFT JOIN repair_code c3 ON c3.id = t.damage_type_id LEFT JOIN repair_code c4 ON c4.id = t.repair_type_id
), m AS (SELECT max(id) AS max_id FROM tariff_line)
SELECT (m.max_id + 1) * (p.pair_no + 1) + k.id AS line_id, k.id AS origin_line_id, p.target AS tariff_id,
       k.combined_code, k.quantity, k.repair_code, k.sts, k.material_price, k.tax_ids,
       CAST(round(k.sts * h.sts_value, 2) AS DECIMAL(18,2)) AS labour_price,
       CAST(len(k.materials) AS INTEGER) AS material_count
FROM k JOIN pairs p ON p.source = k.tariff_id CROSS JOIN m LEFT JOIN tariff h ON h.id = p.target
WHERE NOT EXISTS (SELECT 1 FROM k e WHERE e.tariff_id = p.target AND e.quantity = k.quantity
                  AND e.combined_code = k.combined_code)
