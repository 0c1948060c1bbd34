-- Filled photo slots with the JPG check and a size label.
WITH p AS (
  SELECT d.id AS damage_id, u.s.slot AS slot, u.s.file_name AS file_name, u.s.size_bytes AS size_bytes
  FROM damage d, unnest(d.photo_slots) AS u(s) WHERE u.s.file_name IS NOT NULL
), x AS (
  SELECT *, CASE WHEN contains(file_name, '.') THEN lower(regexp_extract(file_name, '\.([^.]*)$', 1)) END AS ext,
         round_even(CAST(size_bytes AS DECIMAL(20,0)) * CAST(0.000001 AS DECIMAL(7,6)), 2) AS mb,
         round_even(CAST(size_bytes AS DECIMAL(20,0)) * CAST(0.001 AS DECIMAL(4,3)), 2) AS kb
  FROM p
)
SELECT damage_id, slot, file_name, size_bytes, coalesce(ext = 'jpg', false) AS accepted,
       CASE WHEN NOT coalesce(ext = 'jpg', false) THEN 'not jpg' END AS reason,
       CASE WHEN size_bytes IS NULL THEN NULL
            WHEN mb >= 1 THEN regexp_replace(regexp_replace(CAST(CAST(mb AS DECIMAL(20,2)) AS VARCHAR), '0$', ''), '\.$', '.0') || ' Mb'
            ELSE regexp_replace(regexp_replace(CAST(CAST(kb AS DECIMAL(20,2)) AS VARCHAR), '0$', ''), '\.$', '.0') || ' Kb' END AS size_label
FROM x
