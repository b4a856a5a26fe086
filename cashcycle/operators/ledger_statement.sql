-- Per dealer statement for March 2026: balances over the whole ledger, then filtered.
WITH e AS (
  SELECT dealer_id, 'ORDER' AS type, id AS ref_id, order_date AS date, amount AS debit, CAST(0 AS DECIMAL(10,2)) AS credit
  FROM dealer_orders
  UNION ALL
  SELECT o.dealer_id, 'PAYMENT', p.id, p.date, CAST(0 AS DECIMAL(10,2)), p.amount
  FROM payments p JOIN dealer_orders o ON o.id = p.order_id
), b AS (
  SELECT *, SUM(debit - credit) OVER (PARTITION BY dealer_id ORDER BY date, type, ref_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
  FROM e
), f AS (
  SELECT * FROM b WHERE date >= TIMESTAMP '2026-03-01' AND date < TIMESTAMP '2026-04-01'
), per AS (
  SELECT dealer_id, SUM(debit) AS td, SUM(credit) AS tc, arg_max(balance, (date, type, ref_id)) AS cb FROM f GROUP BY 1
)
SELECT d.id AS dealer_id, d.dealer_name, d.phone AS mobile, d.address,
       COALESCE(per.td, 0) AS total_debit, COALESCE(per.tc, 0) AS total_credit, COALESCE(per.cb, 0) AS closing_balance
FROM dealers d LEFT JOIN per ON per.dealer_id = d.id
