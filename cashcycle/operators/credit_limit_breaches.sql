-- Credit orders past their dealer's limit: all orders so far, less booking money and earlier payments.
WITH paid AS (SELECT order_id, SUM(amount) AS paid FROM payments GROUP BY order_id),
placed AS (
  SELECT o.id, o.dealer_id, o.order_date, o.payment_type,
         SUM(o.amount - GREATEST(o.paid_amount - COALESCE(paid, 0), 0)) OVER (
           PARTITION BY o.dealer_id ORDER BY o.order_date, o.id ROWS UNBOUNDED PRECEDING) AS debit
  FROM dealer_orders o LEFT JOIN paid ON paid.order_id = o.id
),
credits AS (
  SELECT DISTINCT o.dealer_id, p.date,
         SUM(p.amount) OVER (PARTITION BY o.dealer_id ORDER BY p.date RANGE UNBOUNDED PRECEDING) AS credit
  FROM payments p JOIN dealer_orders o ON o.id = p.order_id
),
exposed AS (
  SELECT placed.*, debit - COALESCE(credit, 0) AS exposure
  FROM placed ASOF LEFT JOIN credits ON placed.dealer_id = credits.dealer_id AND placed.order_date > credits.date
)
SELECT e.id AS order_id, dealer_id, order_date, credit_limit, exposure, exposure - credit_limit AS excess
FROM exposed e JOIN dealers d ON d.id = dealer_id
WHERE UPPER(TRIM(payment_type)) = 'CREDIT' AND credit_limit > 0 AND exposure > credit_limit
