-- Damage lines numbered per order by id.
SELECT id AS damage_id, order_id,
       CAST(row_number() OVER (PARTITION BY order_id ORDER BY id) AS INTEGER) AS seq_num
FROM damage
