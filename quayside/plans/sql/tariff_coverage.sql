-- Damage lines of each tariff's orders that find a price and that do not.
WITH tl AS (
  SELECT t.id, t.tariff_id, t.quantity,
         coalesce(c1.code, '') || '|' || coalesce(c2.code, '') || '|' || coalesce(c3.code, '') || '|'
           || coalesce(c4.code, '') || '|' || CAST(CAST(trunc(t.length) AS BIGINT) AS VARCHAR)
           || ' x ' || CAST(CAST(trunc(t.width) AS BIGINT) AS VARCHAR) AS code
  FROM tariff_line t
  LEFT JOIN repair_code c1 ON c1.id = t.component_id LEFT JOIN repair_code c2 ON c2.id = t.location_id
  LEFT JOIN repair_code c3 ON c3.id = t.damage_type_id LEFT JOIN repair_code c4 ON c4.id = t.repair_type_id
), d AS (
  SELECT d.id, o.tariff_id, d.quantity,
         c1.code || '|' || c2.code || '|' || c3.code || '|' || c4.code || '|'
           || coalesce(nullif(d.length, ''), '0') || ' x ' || coalesce(nullif(d.width, ''), '0') AS code
  FROM damage d JOIN repair_order o ON o.id = d.order_id AND o.tariff_id IS NOT NULL
  LEFT JOIN repair_code c1 ON c1.id = d.component_id LEFT JOIN repair_code c2 ON c2.id = d.location_id
  LEFT JOIN repair_code c3 ON c3.id = d.damage_type_id LEFT JOIN repair_code c4 ON c4.id = d.repair_type_id
), m AS (
  SELECT d.tariff_id, EXISTS (SELECT 1 FROM tl WHERE tl.tariff_id = d.tariff_id AND tl.quantity = d.quantity
                              AND tl.code = d.code) AS priced FROM d
)
SELECT tariff_id, count(*) AS damage_lines, count(*) FILTER (WHERE priced) AS priced_lines,
       count(*) FILTER (WHERE NOT priced) AS unpriced_lines,
       CAST(count(*) FILTER (WHERE priced) AS DOUBLE) / count(*) AS priced_share
FROM m GROUP BY tariff_id
