-- Values that differ once tariff 1 gets 27.5 and other tariffs with ids divisible by 3 gain 1.
WITH t AS (
  SELECT id, partner_id, sts_value AS old_rate,
         CASE WHEN id = 1 THEN CAST(27.5 AS DECIMAL(18,4)) WHEN id % 3 = 0 THEN sts_value + 1 ELSE sts_value END AS new_rate
  FROM tariff
), l AS (
  SELECT l.id, t.id AS tariff_id, t.partner_id, l.material_price, round(l.sts * t.old_rate, 2) AS old_labour,
         round(l.sts * t.new_rate, 2) AS new_labour
  FROM tariff_line l JOIN t ON t.id = l.tariff_id
), c AS (
  SELECT 'repair.tariff' AS model, id AS res_id, 'sts_value' AS field_name, id AS tariff_id, partner_id,
         old_rate AS old_value, new_rate AS new_value FROM t
  UNION ALL SELECT 'repair.tariff.line', id, 'labour_price', tariff_id, partner_id, old_labour, new_labour FROM l
  UNION ALL SELECT 'repair.tariff.line', id, 'subtotal', tariff_id, partner_id,
                   round(old_labour + material_price, 2), round(new_labour + material_price, 2) FROM l
)
SELECT model, res_id, field_name, tariff_id, partner_id, CAST(old_value AS DECIMAL(28,4)), CAST(new_value AS DECIMAL(28,4))
FROM c WHERE old_value IS DISTINCT FROM new_value
