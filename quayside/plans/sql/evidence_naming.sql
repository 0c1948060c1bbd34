-- Photos renamed after the container, numbered per order by (damage, slot).
WITH p AS (
  SELECT d.id AS damage_id, d.order_id, u.s.slot AS slot, u.s.file_name AS file_name
  FROM damage d, unnest(d.photo_slots) AS u(s) WHERE u.s.file_name IS NOT NULL AND contains(u.s.file_name, '.')
)
SELECT p.damage_id, p.slot, p.order_id,
       coalesce(o.container_label, '') || '(' || CAST(row_number() OVER (PARTITION BY p.order_id ORDER BY p.damage_id, p.slot) AS VARCHAR)
         || ').' || regexp_extract(p.file_name, '\.([^.]*)$', 1) AS new_name
FROM p LEFT JOIN repair_order o ON o.id = p.order_id
