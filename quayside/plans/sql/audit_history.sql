-- The five latest audit entries of every repair order.
WITH c AS (SELECT DISTINCT ON (id) * FROM call_log WHERE model = 'repair.order' AND method IN ('create', 'write', 'unlink')),
r AS (SELECT res_id, CAST(row_number() OVER (PARTITION BY res_id ORDER BY ts DESC, id DESC) AS INTEGER) AS rank,
             id AS call_id, method, ts, user_id FROM c)
SELECT * FROM r WHERE rank <= 5
