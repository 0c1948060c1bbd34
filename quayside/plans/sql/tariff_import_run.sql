-- Per uploaded sheet: rows, whether it loads (no rejected row), lines and materials added, first reject.
WITH rejects AS (
  WITH r AS (SELECT DISTINCT ON (sheet_id, row_no) * FROM tariff_sheet),
codes AS (SELECT kind, code, min(id) AS id FROM repair_code GROUP BY kind, code),
pk AS (SELECT h, min(id) AS product_id FROM (SELECT upper(name) AS h, id FROM product
        UNION ALL SELECT upper(default_code), id FROM product WHERE default_code IS NOT NULL) z GROUP BY h),
hd AS (
  SELECT r.sheet_id, upper(u.h) AS h, pk.product_id
  FROM r, unnest(r.cells) WITH ORDINALITY AS u(h, pos) LEFT JOIN pk ON pk.h = upper(u.h)
  WHERE r.row_no = 1 AND u.pos >= 11
), head AS (
  SELECT sheet_id, 1 AS row_no,
         CASE WHEN count(*) FILTER (WHERE product_id IS NULL) > 0 THEN 'unknown product column'
              WHEN count(h) > count(DISTINCT h) THEN 'repeated product column' END AS reason
  FROM hd GROUP BY sheet_id
), d AS (
  SELECT sheet_id, row_no, cells[1] AS c0, cells[2] AS c1, cells[3] AS c2, cells[4] AS c3,
         cells[5] AS c4, cells[6] AS c5, cells[7] AS c6, cells[8] AS c7, cells[9] AS c8, cells[10] AS c9
  FROM r WHERE row_no > 1
), x AS (
  SELECT d.sheet_id, d.row_no, d.c7, k0.id AS comp, k1.id AS loc, k2.id AS dam, k3.id AS rep,
    CASE WHEN coalesce(c0, '') = '' OR coalesce(c1, '') = '' OR coalesce(c2, '') = '' OR coalesce(c3, '') = ''
              OR coalesce(c7, '') = '' THEN 'blank code'
         WHEN k0.id IS NULL OR k1.id IS NULL OR k2.id IS NULL OR k3.id IS NULL THEN 'unknown code'
         WHEN list_bool_or([coalesce(v, '') <> '' AND NOT regexp_full_match(trim(v), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                            FOR v IN [c4, c5, c6, c8, c9]]) THEN 'bad number' END AS reason,
    [CASE WHEN coalesce(v, '') = '' THEN CAST(0 AS DECIMAL(18,4))
          ELSE CAST(round(TRY_CAST(trim(v) AS DECIMAL(38,12)), 4) AS DECIMAL(18,4)) END
     FOR v IN [c4, c5, c6, c8]] AS nums
  FROM d
  LEFT JOIN codes k0 ON k0.kind = 'component' AND k0.code = upper(c0)
  LEFT JOIN codes k1 ON k1.kind = 'location' AND k1.code = upper(c1)
  LEFT JOIN codes k2 ON k2.kind = 'damage' AND k2.code = upper(c2)
  LEFT JOIN codes k3 ON k3.kind = 'repair_type' AND k3.code = upper(c3)
), y AS (
  SELECT sheet_id, row_no,
         coalesce(reason, CASE WHEN row_number() OVER (PARTITION BY sheet_id, reason IS NULL, comp, loc, dam, rep,
                                                        nums[1], nums[2], nums[3], c7, nums[4] ORDER BY row_no) > 1
                               THEN 'repeated row' END) AS reason
  FROM x
)
SELECT sheet_id, CAST(row_no AS INTEGER) AS row_no, reason FROM head WHERE reason IS NOT NULL
UNION ALL
SELECT sheet_id, CAST(row_no AS INTEGER) AS row_no, reason FROM y WHERE reason IS NOT NULL
), mats AS (
  WITH r AS (SELECT DISTINCT ON (sheet_id, row_no) * FROM tariff_sheet),
codes AS (SELECT kind, code, min(id) AS id FROM repair_code GROUP BY kind, code),
pk AS (SELECT h, min(id) AS product_id FROM (SELECT upper(name) AS h, id FROM product
        UNION ALL SELECT upper(default_code), id FROM product WHERE default_code IS NOT NULL) z GROUP BY h),
hd AS (
  SELECT r.sheet_id, u.pos, pk.product_id, p.uom_id
  FROM r, unnest(r.cells) WITH ORDINALITY AS u(h, pos) JOIN pk ON pk.h = upper(u.h) JOIN product p ON p.id = pk.product_id
  WHERE r.row_no = 1 AND u.pos >= 11
), d AS (
  SELECT sheet_id, row_no, cells, cells[1] AS c0, cells[2] AS c1, cells[3] AS c2, cells[4] AS c3,
         cells[5] AS c4, cells[6] AS c5, cells[7] AS c6, cells[8] AS c7, cells[9] AS c8, cells[10] AS c9
  FROM r WHERE row_no > 1
), x AS (
  SELECT d.sheet_id, d.row_no, d.cells, d.c7, k0.id AS comp, k1.id AS loc, k2.id AS dam, k3.id AS rep,
    CASE WHEN coalesce(c0, '') = '' OR coalesce(c1, '') = '' OR coalesce(c2, '') = '' OR coalesce(c3, '') = ''
              OR coalesce(c7, '') = '' THEN 'blank code'
         WHEN k0.id IS NULL OR k1.id IS NULL OR k2.id IS NULL OR k3.id IS NULL THEN 'unknown code'
         WHEN list_bool_or([coalesce(v, '') <> '' AND NOT regexp_full_match(trim(v), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                            FOR v IN [c4, c5, c6, c8, c9]]) THEN 'bad number' END AS reason,
    [CASE WHEN coalesce(v, '') = '' THEN CAST(0 AS DECIMAL(18,4))
          ELSE CAST(round(TRY_CAST(trim(v) AS DECIMAL(38,12)), 4) AS DECIMAL(18,4)) END
     FOR v IN [c4, c5, c6, c8]] AS nums
  FROM d
  LEFT JOIN codes k0 ON k0.kind = 'component' AND k0.code = upper(c0)
  LEFT JOIN codes k1 ON k1.kind = 'location' AND k1.code = upper(c1)
  LEFT JOIN codes k2 ON k2.kind = 'damage' AND k2.code = upper(c2)
  LEFT JOIN codes k3 ON k3.kind = 'repair_type' AND k3.code = upper(c3)
), kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sheet_id, comp, loc, dam, rep, nums[1], nums[2], nums[3],
                                              c7, nums[4] ORDER BY row_no) AS k FROM x WHERE reason IS NULL) z
  WHERE k = 1
), cells AS (
  SELECT kept.sheet_id, kept.row_no, u.pos, u.v FROM kept, unnest(kept.cells) WITH ORDINALITY AS u(v, pos)
  WHERE u.pos >= 11
)
SELECT c.sheet_id, CAST(c.row_no AS INTEGER), CAST(c.pos - 1 AS INTEGER) AS column_no, hd.product_id,
       CAST(round(TRY_CAST(trim(c.v) AS DECIMAL(38,12)), 4) AS DECIMAL(18,4)) AS quantity, hd.uom_id
FROM cells c JOIN hd ON hd.sheet_id = c.sheet_id AND hd.pos = c.pos
WHERE coalesce(c.v, '') <> '' AND regexp_full_match(trim(c.v), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
  AND TRY_CAST(trim(c.v) AS DECIMAL(38,12)) <> 0
), sheets AS (
  SELECT sheet_id, min(tariff_id) AS tariff_id, count(*) FILTER (WHERE row_no > 1) AS data_rows
  FROM (SELECT DISTINCT ON (sheet_id, row_no) * FROM tariff_sheet) s GROUP BY sheet_id
), fr AS (SELECT sheet_id, min(row_no) AS r FROM rejects GROUP BY sheet_id),
frr AS (SELECT fr.sheet_id, fr.r, rejects.reason FROM fr JOIN rejects ON rejects.sheet_id = fr.sheet_id AND rejects.row_no = fr.r),
mc AS (SELECT sheet_id, count(*) AS n FROM mats GROUP BY sheet_id)
SELECT s.sheet_id, s.tariff_id, CAST(s.data_rows AS INTEGER), frr.r IS NULL AS loaded,
       CAST(CASE WHEN frr.r IS NULL THEN s.data_rows ELSE 0 END AS INTEGER) AS lines_added,
       CAST(CASE WHEN frr.r IS NULL THEN coalesce(mc.n, 0) ELSE 0 END AS INTEGER) AS materials_added,
       CAST(frr.r AS INTEGER) AS first_reject_row, frr.reason AS first_reason
FROM sheets s LEFT JOIN frr ON frr.sheet_id = s.sheet_id LEFT JOIN mc ON mc.sheet_id = s.sheet_id
