-- Tariff keys held by two or more lines.
WITH k AS (
  SELECT t.id, t.tariff_id, t.quantity,
         coalesce(c1.code, '') || '|' || coalesce(c2.code, '') || '|' || coalesce(c3.code, '') || '|'
           || coalesce(c4.code, '') || '|' || CAST(CAST(trunc(t.length) AS BIGINT) AS VARCHAR)
           || ' x ' || CAST(CAST(trunc(t.width) AS BIGINT) AS VARCHAR) AS combined_code
  FROM tariff_line t
  LEFT JOIN repair_code c1 ON c1.id = t.component_id
  LEFT JOIN repair_code c2 ON c2.id = t.location_id
  LEFT JOIN repair_code c3 ON c3.id = t.damage_type_id
  LEFT JOIN repair_code c4 ON c4.id = t.repair_type_id
)
SELECT tariff_id, quantity, combined_code, count(*) AS line_count, list_sort(list(id)) AS line_ids
FROM k GROUP BY tariff_id, quantity, combined_code HAVING count(*) > 1
