-- Customers due on each day of 2024 by weekly weekday or monthly day.
WITH days AS (SELECT CAST(d AS DATE) AS run_date FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY) r(d))
SELECT p.id AS partner_id, days.run_date
FROM partner p, days
WHERE p.customer AND (
  (p.invoice_type = 'weekly' AND TRY_CAST(p.invoice_weekday AS INTEGER) = isodow(days.run_date) - 1)
  OR (p.invoice_type = 'monthly' AND TRY_CAST(p.invoice_day AS INTEGER) = day(days.run_date)))
