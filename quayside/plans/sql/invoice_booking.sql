-- Each invoice's rate and its ledger lines in company currency.
WITH i AS (SELECT id, invoice.* FROM office_record WHERE invoice IS NOT NULL AND invoice.state IS DISTINCT FROM 'cancel'),
x AS (SELECT id AS rate_id, exchange_rate.currency_id AS rate_currency, exchange_rate.valid_from AS valid_from, exchange_rate.rate AS market
      FROM office_record WHERE exchange_rate IS NOT NULL),
r AS (
  SELECT i.id, CAST(CASE WHEN any_value(i.currency_id) = 1 THEN 1 WHEN any_value(i.currency_rate) <> 0 THEN any_value(i.currency_rate)
                    ELSE coalesce(arg_max(x.market, (x.valid_from, x.rate_id)), 1) END AS DECIMAL(18,6)) AS rate
  FROM i LEFT JOIN x ON x.rate_currency = i.currency_id AND (i.date_invoice IS NULL OR x.valid_from <= i.date_invoice)
  GROUP BY i.id
), j AS (
  SELECT j.journal_line.invoice_id AS invoice_id, coalesce(j.journal_line.debit, 0) AS debit, coalesce(j.journal_line.credit, 0) AS credit,
         j.journal_line.currency_id IS NOT NULL AND coalesce(j.journal_line.amount_currency, 0) <> 0 AS is_foreign,
         round(CAST(abs(j.journal_line.amount_currency) AS DECIMAL(38,12)) / r.rate, 2) AS amount
  FROM office_record j JOIN r ON r.id = j.journal_line.invoice_id WHERE j.journal_line IS NOT NULL
), s AS (
  SELECT invoice_id, count(*) AS lines, count(*) FILTER (is_foreign) AS revalued,
         sum(CASE WHEN is_foreign AND credit = 0 AND debit <> 0 THEN CAST(amount AS DECIMAL(18,2)) ELSE debit END) AS debit,
         sum(CASE WHEN is_foreign AND credit <> 0 THEN CAST(amount AS DECIMAL(18,2)) ELSE credit END) AS credit
  FROM j GROUP BY invoice_id
)
SELECT r.id, r.rate, coalesce(lines, 0), coalesce(revalued, 0), coalesce(debit, 0), coalesce(credit, 0), coalesce(debit - credit, 0)
FROM r LEFT JOIN s ON s.invoice_id = r.id
