-- Mails for submitted orders of EDI customers: the estimate file and the photos.
WITH o AS (
  SELECT o.id AS order_id, p.edi_email_file, p.edi_email_images, coalesce(o.container_label, '') AS c,
         coalesce(o.reference, '') AS r
  FROM repair_order o JOIN partner p ON p.id = o.partner_id AND p.edi_partner
  WHERE o.state = 'submitted'
), ph AS (
  SELECT d.order_id, u.s.file_name AS f FROM damage d, unnest(d.photo_slots) AS u(s) WHERE u.s.file_name IS NOT NULL
), g AS (SELECT order_id, count(*) AS n, list_sort(list(f)) AS names FROM ph GROUP BY order_id)
SELECT order_id, 'edi' AS kind, edi_email_file AS recipient, c || '_' || r AS subject, [c || '.txt'] AS attachments FROM o
UNION ALL
SELECT o.order_id, 'images', o.edi_email_images, c || '_' || r,
       CASE WHEN g.n >= 20 THEN [c || '.zip'] ELSE g.names END
FROM o JOIN g ON g.order_id = o.order_id
