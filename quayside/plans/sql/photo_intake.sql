-- Uploads that fill a damage line up to five JPG photos, numbered per order with the stored ones.
WITH d AS (SELECT d.id, d.order_id, coalesce(o.container_label, '') AS label, d.photo_slots FROM damage d LEFT JOIN repair_order o ON o.id = d.order_id),
s AS (SELECT r.id AS place, photo.damage_id AS damage_id, photo.file_name AS file_name, d.order_id, d.label
      FROM office_record r JOIN d ON d.id = photo.damage_id WHERE photo IS NOT NULL),
e AS (SELECT id AS damage_id, order_id, label, unnest(photo_slots) AS p FROM d),
u AS (SELECT damage_id, order_id, label, p.slot AS slot, p.file_name AS file_name,
             contains(p.file_name, '.') AND lower(split_part(p.file_name, '.', -1)) = 'jpg' AS jpg FROM e WHERE p.file_name IS NOT NULL),
n AS (SELECT *, sum(CAST(jpg AS INT)) OVER (PARTITION BY damage_id ORDER BY slot)
             + (SELECT count(*) FROM s WHERE s.damage_id = u.damage_id) AS total FROM u),
r AS (SELECT *, CASE WHEN NOT jpg THEN 'not jpg' WHEN total > 5 THEN 'full' END AS reason FROM n),
a AS (SELECT order_id, label, damage_id, 0 AS upload, place, file_name FROM s WHERE contains(file_name, '.')
      UNION ALL SELECT order_id, label, damage_id, 1, slot, file_name FROM r WHERE reason IS NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY damage_id, upload, place) AS n FROM a)
SELECT r.damage_id, r.slot, r.order_id, r.reason,
       CASE WHEN r.reason IS NULL THEN k.label || '(' || k.n || ').' || split_part(k.file_name, '.', -1) END AS new_name
FROM r LEFT JOIN k ON k.upload = 1 AND k.damage_id = r.damage_id AND k.place = r.slot
