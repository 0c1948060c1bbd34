-- Damage lines with their container and printed combined code.
SELECT d.order_id, d.id AS damage_id, o.container_label,
       coalesce(c1.code, '') || '|' || coalesce(c2.code, '') || '|' || coalesce(c3.code, '') || '|'
         || coalesce(c4.code, '') || '|' || coalesce(d.length, '') || ' x ' || coalesce(d.width, '') AS combined_code,
       d.quantity
FROM damage d JOIN repair_order o ON o.id = d.order_id
LEFT JOIN repair_code c1 ON c1.id = d.component_id
LEFT JOIN repair_code c2 ON c2.id = d.location_id
LEFT JOIN repair_code c3 ON c3.id = d.damage_type_id
LEFT JOIN repair_code c4 ON c4.id = d.repair_type_id
