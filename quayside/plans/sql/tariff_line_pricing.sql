-- Combined code, labour and subtotal of each tariff line.
SELECT t.id AS line_id, t.tariff_id,
       coalesce(c1.code, '') || '|' || coalesce(c2.code, '') || '|' || coalesce(c3.code, '') || '|'
         || coalesce(c4.code, '') || '|' || CAST(CAST(trunc(t.length) AS BIGINT) AS VARCHAR)
         || ' x ' || CAST(CAST(trunc(t.width) AS BIGINT) AS VARCHAR) AS combined_code,
       CAST(round(t.sts * h.sts_value, 2) AS DECIMAL(18,2)) AS labour_price,
       CAST(round(round(t.sts * h.sts_value, 2) + t.material_price, 2) AS DECIMAL(18,2)) AS subtotal
FROM tariff_line t
LEFT JOIN tariff h ON h.id = t.tariff_id
LEFT JOIN repair_code c1 ON c1.id = t.component_id
LEFT JOIN repair_code c2 ON c2.id = t.location_id
LEFT JOIN repair_code c3 ON c3.id = t.damage_type_id
LEFT JOIN repair_code c4 ON c4.id = t.repair_type_id
