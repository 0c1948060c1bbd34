-- Lines after tariff 1 gets 27.5 and other tariffs with ids divisible by 3 gain 1.
WITH t AS (
  SELECT id, sts_value AS old_value,
         CASE WHEN id = 1 THEN CAST(27.5 AS DECIMAL(18,4)) WHEN id % 3 = 0 THEN sts_value + 1 ELSE sts_value END AS new_value
  FROM tariff
)
SELECT l.id AS line_id, l.tariff_id, CAST(t.new_value AS DECIMAL(18,4)) AS new_sts_value,
       coalesce(t.new_value <> t.old_value, false) AS repriced,
       CAST(round(l.sts * t.new_value, 2) AS DECIMAL(18,2)) AS labour_price,
       CAST(round(round(l.sts * t.new_value, 2) + l.material_price, 2) AS DECIMAL(18,2)) AS subtotal
FROM tariff_line l LEFT JOIN t ON t.id = l.tariff_id
