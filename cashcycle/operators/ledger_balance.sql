-- Running balance per dealer: orders debit, payments credit.
WITH e AS (
  SELECT dealer_id, 'ORDER' AS type, id AS ref_id, order_date AS date, amount AS debit, CAST(0 AS DECIMAL(10,2)) AS credit
  FROM dealer_orders
  UNION ALL
  SELECT o.dealer_id, 'PAYMENT', p.id, p.date, CAST(0 AS DECIMAL(10,2)), p.amount
  FROM payments p JOIN dealer_orders o ON o.id = p.order_id
)
SELECT *, SUM(debit - credit) OVER (PARTITION BY dealer_id ORDER BY date, type, ref_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
FROM e
